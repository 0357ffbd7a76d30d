import os
import subprocess
import sys


def test_run_star_command(data_root, scratch_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    out = os.path.join(scratch_dir, "star")
    cmd = [sys.executable, "-m", "encore", "--master", "local[2]", "run-star",
           "--data", os.path.join(data_root, "sf0.001"), "--out", out]
    done = subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=600,
                          cwd=scratch_dir)
    assert done.returncode == 0, done.stderr[-2000:]
    counts = dict(line.split("\t") for line in done.stdout.strip().splitlines())
    assert set(counts) == {"users", "songs", "artists", "time", "songplays"}
    assert all(int(v) > 0 for v in counts.values())


def test_json_star_command(spark, data_root, scratch_dir):
    from encore.sources import tables
    odd = os.path.join(data_root, "odd")
    lines = tables.log_lines(spark, odd).toPandas().sort_values(["file_key", "line_no"])
    for key, group in lines.groupby("file_key"):
        path = os.path.join(scratch_dir, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(group["line"]) + "\n")
    for key, body in tables.song_files(spark, odd).toPandas().itertuples(index=False):
        path = os.path.join(scratch_dir, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(body)
    paths = os.path.join(scratch_dir, "paths.parquet")
    tables.log_json_paths(spark, odd).write.parquet(paths)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    cmd = [sys.executable, "-m", "encore", "--master", "local[2]", "json-star",
           "--events", os.path.join(scratch_dir, "log-data"),
           "--songs", os.path.join(scratch_dir, "song_data"), "--paths", paths,
           "--out", os.path.join(scratch_dir, "star")]
    done = subprocess.run(cmd, env=dict(os.environ, PYTHONPATH=repo), capture_output=True,
                          text=True, timeout=900, cwd=scratch_dir)
    assert done.returncode == 0, done.stderr[-2000:]
    counts = {k: int(v) for k, v in (line.split("\t") for line in done.stdout.strip().splitlines())}
    assert counts["staging_events"] + counts["rejected_lines"] == len(lines)
    assert counts["songplays"] > 0


def test_reset_command_twice(data_root, scratch_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    cmd = [sys.executable, "-m", "encore", "--master", "local[2]", "reset",
           "--paths", os.path.join(data_root, "sf0.001", "log_json_paths.parquet"),
           "--out", os.path.join(scratch_dir, "star")]
    outputs = []
    for _ in range(2):
        done = subprocess.run(cmd, env=dict(os.environ, PYTHONPATH=repo), capture_output=True,
                              text=True, timeout=600, cwd=scratch_dir)
        assert done.returncode == 0, done.stderr[-2000:]
        outputs.append(sorted(done.stdout.strip().splitlines()))
    assert outputs[0] == outputs[1]
    rows = {line.split("\t")[0]: line.split("\t")[1:] for line in outputs[0]}
    assert rows["staging_events"] == ["18", "0"] and rows["songplays"] == ["9", "0"]
    assert len(rows) == 7
