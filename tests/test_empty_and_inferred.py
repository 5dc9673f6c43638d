"""Session jobs on a table without rows, and JSON values that the declared types can't hold."""

import json

import pytest

from quarry.plans import loading, sessions


@pytest.mark.parametrize(
    "job", [sessions.session_feature_scaling, sessions.session_cluster_cost, sessions.intrusion_segmentation, sessions.session_clusters_by_location]
)
def test_no_sessions_no_rows(spark, sf_small, tmp_path, job):
    table = spark.read.parquet(f"{sf_small}/hack_sessions.parquet")
    table.where("false").write.parquet(f"{tmp_path}/hack_sessions.parquet")
    found = job(spark, str(tmp_path))
    assert found.count() == 0 and len(found.columns) >= 2


def test_declared_and_inferred_reads_are_compared(spark, tmp_path):
    rows = [{"age": 30, "name": "Ann"}, {"age": 3_000_000_000, "name": "Old"}, {"name": "No age"}, {"age": 30, "name": "Ann"}]
    (tmp_path / "in.json").write_text("\n".join(map(json.dumps, rows)))
    result = loading.load_people_records(spark, str(tmp_path / "in.json"), str(tmp_path / "out"))
    assert result.table.count() == 4
    found = sorted((r.read, r.age, r.name) for r in result.differences.collect())
    assert found == [("declared", None, "Old"), ("inferred", "3000000000", "Old")]
