"""Tests that the number of read tasks does not grow with the number of landed files."""

from bathecast.runtime import get_parallelism
from bathecast.sources.landed_files import read_files
from tests.support.costs import costs


def test_small_files_are_coalesced_into_fewer_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "128m")
    num_files = 6 * get_parallelism(session)
    for i in range(num_files):
        (tmp_path / f"{i}.csv").write_text("x" * i)
    with costs(session) as metrics:
        files = read_files(session, str(tmp_path)).collect()
    assert sorted(len(file.content) for file in files) == list(range(num_files))
    assert max(metrics.tasks) <= 3 * get_parallelism(session)
