"""Totals that follow changed extract files, and train runs joined from the stream."""

import os
from collections import defaultdict
from datetime import datetime, timedelta
from metrolens.plans import arrivals as feed_jobs
from metrolens.sources import tables
from metrolens.streaming import landing, train_runs

HEADER = "use_dt,line_num,sub_sta_nm,ride_pasgr_num,alight_pasgr_num,work_dt\n"


def _write(folder, name, *rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write(HEADER + "".join(f"{row},\n" for row in rows))


def test_runs_do_not_depend_on_batches(spark, data_root, scratch_dir):
    snapshots = tables.arrival_snapshots(spark, os.path.join(data_root, "sf0.01")).where("pmod(snapshot_id, 3) > 0")
    landed, runs = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "runs")
    # Late and repeated landings: each response lands with its last digit, some twice.
    for digits in ((7, 1, 2), (0, 7, 9, 4), (3, 5, 6, 8, 0)):
        snapshots.where(f"snapshot_id % 10 in {digits}").coalesce(1).write.mode("append").parquet(landed)
        stream = landing.snapshot_stream(spark, landed, files_per_batch=1)
        train_runs.start_runs(stream, runs, os.path.join(scratch_dir, "progress"), gap_minutes=600).awaitTermination()
    calls = defaultdict(set)
    for r in feed_jobs.feed.unnest(feed_jobs.feed.parse_snapshots(snapshots)).where("arvlCd in ('0', '1', '2')").collect():
        if r["btrainNo"] is not None and r["statnNm"] is not None and len(r["recptnDt"] or "") > 10:
            calls[r["btrainNo"]].add((datetime.fromisoformat(r["recptnDt"]), r["statnNm"]))
    expected = []
    for train, own in calls.items():
        chain = []
        for at, station in [*sorted(own), (datetime.max, "")]:
            if chain and at - chain[-1][0] > timedelta(minutes=600):
                expected.append((train, chain[0][0], chain[-1][0], len(chain), list(dict.fromkeys(s for _, s in chain))))
                chain = []
            chain.append((at, station))
    got = [tuple(r) for r in train_runs.current_runs(spark, runs).collect()]
    assert sorted(got) == sorted(expected) and max(r[3] for r in got) > 2
