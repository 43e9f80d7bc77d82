"""Compare each streaming job with its batch equivalent, restarting it per batch and replaying one batch."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.support import (
    NAN,
    SMALL_PATCH,
    ReferenceEnsemble,
    timestamp_at_minute,
    create_df,
    generate_edge_case_scans,
    reference_patches,
    random_ensemble,
    format_record_line,
    collect_sorted,
    session_settings,
    generate_small_records,
)
from voxelgrove.models.scoring import TreeScorer
from voxelgrove.operators import metrics, voting
from voxelgrove.sources.tables import read_parquet_stream
from voxelgrove.streaming.predictions import (
    CurrentConfusion,
    CurrentVotes,
    HourlyForegroundRate,
)
from voxelgrove.streaming.records import RecordClassifier, RecordIngest
from voxelgrove.streaming.scans import PatchExtractor, ScanClassifier

RECORDS = generate_small_records(60, seed=1)
# The last line is deliberately malformed.
LINES = [
    ("a.csv", line_no, 7, format_record_line(*record))
    for line_no, record in enumerate(RECORDS)
] + [("b", 0, None, "x")]


def generate_log() -> list[tuple]:
    rng = random.Random(2)
    models = ["RF1", "BT1", "BT2"] * 3 + ["rf1"]
    values = [0.0, 1.0, 1.0, 1.0, NAN, None]
    timestamps = [timestamp_at_minute(step * 700) for step in range(9)]
    log = [
        (
            rng.randrange(40),
            rng.choice(models),
            rng.choice(values),
            rng.choice(timestamps),
        )
        for _ in range(500)
    ]
    return log + log[:100]


LOG = generate_log()


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job once per batch, yielding the cumulative input rows. The second batch is replayed."""

    def run(table, batches, start_query):
        input_dir, input_rows = tmp_path / "inbox", []
        for batch_no, batch in enumerate(batches):
            create_df(spark, batch, table).coalesce(2).write.parquet(
                str(input_dir / str(batch_no))
            )
            start_query(
                read_parquet_stream(spark, str(input_dir), table)
            ).awaitTermination()
            if batch_no == 1:
                # Simulate a crash after the output is written but before the batch is committed to the checkpoint.
                commits_dir = tmp_path / "job" / "checkpoint" / "commits"
                last_batch_id = max(
                    int(path.name) for path in commits_dir.glob("[0-9]*")
                )
                (commits_dir / str(last_batch_id)).unlink()
                for checksum in commits_dir.glob(f".{last_batch_id}.crc"):
                    checksum.unlink()
                start_query(
                    read_parquet_stream(spark, str(input_dir), table)
                ).awaitTermination()
            input_rows += batch
            yield input_rows

    return run


@pytest.fixture
def job_at(spark, tmp_path):
    return lambda job_class: job_class(
        spark, str(tmp_path / "job"), until_caught_up=True
    )


def corrupt_parquet_rows(folder):
    """Corrupt the row data of Parquet files but keep their footers, so a query succeeds only if it skips them."""
    assert (paths := list(folder.rglob("*.parquet")))
    for path in paths:
        content = path.read_bytes()
        footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.write_bytes(content[:4] + bytes(footer_start - 4) + content[footer_start:])
        path.with_name(f".{path.name}.crc").unlink()


def split_into_thirds(rows):
    return [rows[start::3] for start in range(3)]


def test_records_are_ingested_exactly_once(feed, job_at):
    job = job_at(RecordIngest)
    for input_rows in feed(
        "train_lines",
        split_into_thirds(LINES),
        lambda lines: job.start(lines, SMALL_PATCH),
    ):
        assert job.read().count() == len(input_rows)
    assert collect_sorted(job.results()) == [
        ("a.csv", line_no, 7, *record) for line_no, record in enumerate(RECORDS)
    ]
    assert collect_sorted(job.quarantine()) == [("b", 0, "x", "wrong_length")]


@pytest.mark.parametrize("max_nodes", [10_000, 70])
def test_records_are_classified_exactly_once(spark, feed, job_at, max_nodes):
    nodes = random_ensemble(SMALL_PATCH.size, seed=3)
    job = job_at(RecordClassifier)
    scorer = TreeScorer(
        create_df(spark, nodes, "model_nodes"), shape=SMALL_PATCH, max_nodes=max_nodes
    )
    list(
        feed(
            "unlabeled_lines",
            split_into_thirds(LINES),
            lambda lines: job.start(lines, scorer),
        )
    )
    reference = ReferenceEnsemble(nodes)
    assert collect_sorted(job.results(), "line_no", "rf1", "bt1", "bt2", "vote") == [
        (line_no, *reference.predictions(voxels), reference.vote(voxels))
        for line_no, (voxels, _) in enumerate(RECORDS)
    ]
    assert job.quarantine().count() == 1


def test_votes_are_updated_as_predictions_arrive(spark, feed, job_at):
    job = job_at(CurrentVotes)
    for input_rows in feed("stored_predictions", split_into_thirds(LOG), job.start):
        expected = voting.with_vote(
            voting.join_predictions(create_df(spark, input_rows, "stored_predictions"))
        )
        assert (
            collect_sorted(job.read())
            == collect_sorted(expected, "row_id", "vote", "decided_at")
            != []
        )


def test_rescoring_retracts_previous_confusion_counts(spark, feed, job_at):
    label_rows = enumerate([0.0, 1.0, 1.0, 2.0, None] * 7)
    labels = create_df(
        spark, [(row_id, None, label) for row_id, label in label_rows], "true_labels"
    )
    job = job_at(CurrentConfusion)
    batches = [[(0, "unknown", 1.0, timestamp_at_minute(0))], *split_into_thirds(LOG)]
    for input_rows in feed(
        "stored_predictions", batches, lambda log: job.start(log, labels)
    ):
        latest = voting.latest_predictions(
            create_df(spark, input_rows, "stored_predictions")
        )
        assert collect_sorted(job.read()) == collect_sorted(
            metrics.confusion_by(latest.join(labels, "row_id"), ["model"], "prediction")
        )


def test_confusion_update_skips_files_between_old_and_new_row_ids(
    spark, feed, job_at, tmp_path
):
    for start_id in range(0, 500, 100):
        spark.range(start_id, start_id + 100).selectExpr(
            "id AS row_id", "1D AS label"
        ).write.parquet(f"{tmp_path}/l/{start_id}")
    job = job_at(CurrentConfusion)
    labels = spark.read.parquet(f"{tmp_path}/l/*")
    history = [
        [
            (start_id + offset, "RF1", 1.0, timestamp_at_minute(0))
            for offset in range(100)
        ]
        for start_id in range(0, 400, 100)
    ]
    batches = [
        *history,
        [(row_id, "RF1", 0.0, timestamp_at_minute(1)) for row_id in (3, 450)],
    ]
    for input_rows in feed(
        "stored_predictions", batches, lambda log: job.start(log, labels)
    ):
        if len(input_rows) == 400:
            for skipped_dir in (
                *tmp_path.glob("l/[123]00"),
                *tmp_path.glob("job/table/rows/commit=[2-9]"),
            ):
                corrupt_parquet_rows(skipped_dir)
    assert collect_sorted(job.read()) == [("RF1", 0, 0, 2, 399)]


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, feed, job_at, tmp_path
):
    list(feed("stored_predictions", [LOG], job_at(CurrentVotes).start))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job" / "checkpoint" / "offsets" / "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_events_are_counted_once_in_their_utc_hour(spark, feed, job_at):
    job = job_at(HourlyForegroundRate)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        list(feed("stored_predictions", split_into_thirds(LOG), job.start))
    n, n_foreground = Counter(), Counter()
    for _, model, prediction, scored_at in set(LOG):
        if model != "rf1" and prediction in (0, 1):
            n[model, scored_at.timestamp() // 3600] += 1
            n_foreground[model, scored_at.timestamp() // 3600] += prediction
    assert [
        (model, hour.timestamp() / 3600, *counts)
        for model, hour, *counts in collect_sorted(job.read())
    ] == [
        (*key, n[key], n_foreground[key], n_foreground[key] / n[key])
        for key in sorted(n)
    ]


def test_drops_only_events_beyond_max_lateness(feed, job_at):
    job = job_at(HourlyForegroundRate)
    batches = [
        [(row_id, "RF1", 1.0, timestamp_at_minute(minute))]
        for row_id, minute in enumerate([6000, 5990, 0])
    ]
    list(
        feed(
            "stored_predictions",
            batches,
            lambda log: job.start(log, max_lateness="1 day"),
        )
    )
    assert [row[1].timestamp() for row in collect_sorted(job.read())] == [
        timestamp_at_minute(hour * 60).timestamp() for hour in (99, 100)
    ]


def make_scan_batches() -> list[list[tuple]]:
    """Split the test scans into two overlapping batches, followed by a late slice and a late voxel."""
    voxels = generate_edge_case_scans()
    late_slice = [row for row in voxels if row[:2] == (7, 0)]
    late_voxel = [row for row in voxels if row[:4] == (7, 3, 0, 0)]
    on_time = sorted(set(voxels) - {*late_slice, *late_voxel}, key=lambda row: row[:4])
    return [on_time[:1000], on_time[900:], late_slice, late_voxel]


def test_each_patch_is_appended_by_the_batch_that_completes_it(spark, feed, job_at):
    centres = list(
        enumerate(
            [*(row[:4] for row in generate_edge_case_scans()[::3]), (7, None, 0, 0)]
        )
    )
    centres_df = create_df(
        spark, [(centre_id, *voxel) for centre_id, voxel in centres], "centres"
    )
    job = job_at(PatchExtractor)
    patch_counts = []
    batches = make_scan_batches()
    for input_rows in feed(
        "scan_voxels",
        batches,
        lambda stream: job.start(stream, centres_df, SMALL_PATCH, (2, 3, 16)),
    ):
        patches = reference_patches(input_rows, SMALL_PATCH)
        expected = [
            (centre_id, voxel[0], patches[voxel])
            for centre_id, voxel in centres
            if voxel in patches
        ]
        assert collect_sorted(job.read()) == expected
        patch_counts.append(len(expected))
    assert patch_counts == sorted(set(patch_counts))


def test_each_voxel_is_classified_once_its_patch_is_complete(
    spark, feed, job_at, tmp_path
):
    nodes = random_ensemble(SMALL_PATCH.size, seed=3)
    job = job_at(ScanClassifier)
    scorer = TreeScorer(create_df(spark, nodes, "model_nodes"), shape=SMALL_PATCH)
    reference = ReferenceEnsemble(nodes)
    for input_rows in feed(
        "scan_voxels",
        make_scan_batches(),
        lambda stream: job.start(stream, scorer, (2, 3, 16)),
    ):
        patches = reference_patches(input_rows, SMALL_PATCH)
        assert collect_sorted(job.read()) == sorted(
            (*voxel, reference.vote(patch)) for voxel, patch in patches.items()
        )
    all_commits_df = spark.read.parquet(str(tmp_path / "job" / "votes" / "rows"))
    assert collect_sorted(all_commits_df.selectExpr("sum(bit_count(complete))")) == [
        (len(patches),)
    ]


def test_scan_classifier_skips_files_between_late_and_new_slices(
    spark, feed, job_at, tmp_path
):
    scorer = TreeScorer(
        create_df(spark, random_ensemble(SMALL_PATCH.size, seed=3), "model_nodes"),
        shape=SMALL_PATCH,
    )
    job = job_at(ScanClassifier)
    slices_by_batch = [(0, 1, 400, 401), (200, 201, 202), (2, 402)]
    batches = [
        [(7, z, r, c, 50) for z in slices for r in range(3) for c in range(3)]
        for slices in slices_by_batch
    ]
    for input_rows in feed(
        "scan_voxels", batches, lambda stream: job.start(stream, scorer)
    ):
        if input_rows[-1] == batches[1][-1]:
            for skipped_dir in tmp_path.glob("job/*/rows/commit=[2-9]"):
                corrupt_parquet_rows(skipped_dir)
    last_commit_df = spark.read.parquet(
        str(tmp_path / "job" / "votes" / "rows" / "commit=4")
    )
    assert collect_sorted(last_commit_df, "z") == [(1,), (401,)]
