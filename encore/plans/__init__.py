"""Jobs and queries: the star-schema build, quality reports, activity and
session analytics, approximate and graph analytics, and the batch jobs."""
