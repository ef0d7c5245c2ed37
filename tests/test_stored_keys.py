"""Keys of stored state: by where the source is and by what it holds."""

from __future__ import annotations

from ledgerlab.sources.datasets import content_key, location_key


def test_uris_keep_their_key_in_any_working_folder(tmp_path, monkeypatch):
    before = [location_key(p) for p in ("s3://bucket/x", "hdfs:///x/", "/data/x")]
    monkeypatch.chdir(tmp_path)
    assert before == [location_key(p) for p in ("s3://bucket/x/", "hdfs:///x", "/data/x/")]


def test_content_key_follows_the_rows(spark):
    rows = spark.createDataFrame([(i, str(i % 3)) for i in range(50)], "a long, b string")
    assert content_key(rows) == content_key(rows.repartition(5)) != content_key(rows.where("a > 0"))
    assert content_key(rows.union(rows.limit(2))) != content_key(rows) != content_key(rows.limit(0))
