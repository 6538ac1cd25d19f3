"""Many landed files and folders, and headers of small and long files; rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile
from ledgerworks.session import LISTING_CONF
from ledgerworks.sources.ledger import file_headers, read_ledger_csv


def test_small_files_share_the_tasks_that_find_their_headers(spark):
    root = tempfile.mkdtemp(prefix="ledgerworks-headers-")
    for i in range(40):
        names = "Sales,id" if i % 2 else "ID,SALES"
        with open(f"{root}/f{i:02}.csv", "w") as fh:
            fh.write("\n \n" * (i % 3) + names + "\n" + "".join(f"{i},{i}\n" for _ in range(i % 4)))
    open(f"{root}/empty.csv", "w").close()
    headers = file_headers(spark.read.text(root))
    assert sorted(r.header for r in headers.collect()) == ["ID,SALES"] * 20 + ["Sales,id"] * 20
    assert headers.select("file").distinct().count() == 40
    assert len(headers.inputFiles()) < 20
    assert sorted(int(r.id) for r in read_ledger_csv(spark, root).collect()) == sorted(i for i in range(40) for _ in range(i % 4))


def test_a_header_is_found_in_a_file_longer_than_a_batch(spark):
    root = tempfile.mkdtemp(prefix="ledgerworks-headers-")
    with open(f"{root}/long.csv", "w") as fh:
        fh.write("\n" * 35_000 + "id,sales\n" + "a,1\n" * 25_000)
    assert [r.header for r in file_headers(spark.read.text(root)).collect()] == ["id,sales"]
    assert read_ledger_csv(spark, root).count() == 25_000


def _most_tasks(spark, group: str, read) -> int:
    """The largest number of tasks in a stage that ``read`` starts."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        read()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return max(info.numTasks for s in stages if (info := tracker.getStageInfo(s)))


def test_many_landed_folders_are_listed_in_few_tasks(spark):
    root = tempfile.mkdtemp(prefix="ledgerworks-folders-")
    for i in range(60):
        os.mkdir(f"{root}/source_file=f{i}")
        with open(f"{root}/source_file=f{i}/part.csv", "w") as fh:
            fh.write(f"id,sales\n{i},1\n")
    found = []
    assert _most_tasks(spark, "landed", lambda: found.append(read_ledger_csv(spark, root))) <= 4 * spark.sparkContext.defaultParallelism
    assert sorted(int(r.id) for r in found[0].collect()) == list(range(60))
    assert spark.conf.get(LISTING_CONF, None) is None
