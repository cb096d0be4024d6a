"""Streams and the incremental sample store: final state, restarts and replays."""

import shutil

import pyarrow.parquet as pq
import pytest

from cohortshift.streaming import jobs as J
from cohortshift.streaming.profile_store import compact_store, current_table, merge_batch
from cohortshift.sources.tables import read_expression_profiles
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monitor_final_state(spark, data_root, folder, tmp_path):
    tables = f"{data_root}/{folder}"
    got = J.run_training_monitor(spark, tables, str(tmp_path / "ck"), str(tmp_path / "out"))
    assert_matches(got, duck(tables), J.TRAINING_MONITOR_SQL, ["run_id", "fold"])


def _split_copy(src, dst_dir, name, parts=2):
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        p = f"{dst_dir}/{name}_{i}.parquet"
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        paths.append(p)
    return paths


def test_monitor_resumes_after_stop(spark, sf001, tmp_path):
    staged, live = tmp_path / "staged", tmp_path / "live"
    staged.mkdir()
    live.mkdir()
    first, second = _split_copy(f"{sf001}/training_log.parquet", str(staged), "training_log")
    shutil.copy(first, live)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    partial = J.run_training_monitor(spark, str(live), ck, out).count()
    shutil.copy(second, live)
    resumed = J.run_training_monitor(spark, str(live), ck, out)
    full = J.run_training_monitor(spark, sf001, str(tmp_path / "ck2"), str(tmp_path / "out2"))
    assert partial <= resumed.count()
    key = ["run_id", "fold"]
    assert sorted(map(tuple, resumed.orderBy(key).collect())) == sorted(map(tuple, full.orderBy(key).collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_stream_final_state(spark, data_root, folder, tmp_path):
    tables = f"{data_root}/{folder}"
    got = J.stream_sample_profiles(spark, tables, str(tmp_path / "ck"), str(tmp_path / "store"))
    assert_matches(got, duck(tables), J.STREAMED_SAMPLES_SQL, ["sample_id"])


def test_profile_stream_split_in_files_resumes(spark, sf001, tmp_path):
    staged, live = tmp_path / "staged", tmp_path / "live"
    staged.mkdir()
    live.mkdir()
    shutil.copy(f"{sf001}/genes.parquet", live)
    parts = _split_copy(f"{sf001}/expression_profiles.parquet", str(staged), "expression_profiles", 3)
    ck, store = str(tmp_path / "ck"), str(tmp_path / "store")
    for p in parts:
        shutil.copy(p, live)
        got = J.stream_sample_profiles(spark, str(live), ck, store)
    assert_matches(got, duck(sf001), J.STREAMED_SAMPLES_SQL, ["sample_id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_final_state_and_replay(spark, data_root, folder, tmp_path):
    tables = f"{data_root}/{folder}"
    store = str(tmp_path / "store")
    got = J.upsert_sample_profiles(spark, tables, store)
    assert_matches(got, duck(tables), J.UPSERTED_SAMPLES_SQL, ["sample_id"])
    # reapplying everything as one more batch changes nothing
    merge_batch(read_expression_profiles(spark, tables), store, 2358, 999)
    again = current_table(store, spark).select(*got.columns)
    assert_matches(again, duck(tables), J.UPSERTED_SAMPLES_SQL, ["sample_id"])


def test_a_later_delivery_of_old_rows_is_merged(spark, sf001, tmp_path):
    """A table that is a folder of part files, of which one comes after the first run."""
    staged, live = tmp_path / "staged", tmp_path / "live"
    staged.mkdir()
    (live / "expression_profiles.parquet").mkdir(parents=True)
    shutil.copy(f"{sf001}/genes.parquet", live)
    for part in _split_copy(f"{sf001}/expression_profiles.parquet", str(staged), "part"):
        shutil.copy(part, live / "expression_profiles.parquet")
        got = J.upsert_sample_profiles(spark, str(live), str(tmp_path / "store"))
    assert_matches(got, duck(sf001), J.UPSERTED_SAMPLES_SQL, ["sample_id"])


def test_a_merge_leaves_the_files_of_earlier_ones(spark, sf001, tmp_path):
    """Also after a compaction, from which the next delivery goes on."""
    staged, live = tmp_path / "staged", tmp_path / "live"
    staged.mkdir()
    live.mkdir()
    shutil.copy(f"{sf001}/genes.parquet", live)
    parts = _split_copy(f"{sf001}/expression_profiles.parquet", str(staged), "expression_profiles", 3)
    store, compacted = tmp_path / "store", tmp_path / "compacted"

    def files():
        return {p: p.stat().st_mtime_ns for part in ("versions", "latest") for p in (store / part).glob("*.parquet")}

    shutil.copy(parts[0], live)
    J.upsert_sample_profiles(spark, str(live), str(store))
    before = files()
    shutil.copy(parts[1], live)
    J.upsert_sample_profiles(spark, str(live), str(store))
    after = files()
    assert before.items() < after.items()

    compact_store(spark, str(store), str(compacted))
    latest = spark.read.parquet(str(compacted / "latest"))
    assert latest.count() == latest.select("sample_id").distinct().count()
    shutil.copy(parts[2], live)
    got = J.upsert_sample_profiles(spark, str(live), str(compacted), str(store / "_progress"))
    assert_matches(got, duck(sf001), J.UPSERTED_SAMPLES_SQL, ["sample_id"])
    assert files() == after
