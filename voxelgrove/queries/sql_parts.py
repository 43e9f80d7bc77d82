"""Shared subqueries for the SQL versions of the queries. They favour readability over performance."""

from __future__ import annotations

_NUMBER_PATTERN = r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *"
NUMBER_LIST_PATTERN = f"'{_NUMBER_PATTERN}(,{_NUMBER_PATTERN})*'"

CONFUSION_AGGREGATES = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp
"""

# Map index i of a rotated or mirrored patch to its source row and column in the original slice.
_ROW, _COLUMN = "(i // 21 % 21)", "(i % 21)"
_SOURCE_COORDS_BY_VARIANT = {
    "original": (_ROW, _COLUMN),
    "rot90": (f"20 - {_COLUMN}", _ROW),
    "rot180": (f"20 - {_ROW}", f"20 - {_COLUMN}"),
    "rot270": (_COLUMN, f"20 - {_ROW}"),
    "mirror": (f"20 - {_ROW}", _COLUMN),
    "mirror_rot90": (_COLUMN, _ROW),
    "mirror_rot180": (_ROW, f"20 - {_COLUMN}"),
    "mirror_rot270": (f"20 - {_COLUMN}", f"20 - {_ROW}"),
}


def is_bright(value: str) -> str:
    return f"({value} > 20 AND NOT isnan({value}))"


def safe_divide(dividend: str, divisor: str) -> str:
    return f"({dividend}) / nullif({divisor}, 0)"


def split_lines(table: str) -> str:
    """Strip trailing commas to get `body`, split it into `fields`, and cast those to `numbers` (NULL on failure)."""
    return f"""(
    SELECT *, rtrim(line, ',') AS body, string_split(body, ',') AS fields,
           list_transform(fields, lambda field: try_cast(trim(field) AS DOUBLE)) AS numbers,
           regexp_full_match(body, {NUMBER_LIST_PATTERN}) AS all_numbers
    FROM {table})"""


def labeled_records(table: str) -> str:
    return f"""(
    SELECT file_name, line_no, scan_id, numbers[1:1323] AS voxels, numbers[1324] AS label
    FROM {split_lines(table)} WHERE all_numbers AND len(fields) = 1324 AND numbers[1324] IN (0, 1))"""


TRAIN_RECORDS = labeled_records("train_lines")
TEST_RECORDS = labeled_records("test_lines")

UNLABELED_RECORDS = f"""(
    SELECT file_name, line_no, numbers[1:1323] AS voxels, NULL::DOUBLE AS label
    FROM {split_lines("unlabeled_lines")}
    WHERE len(fields) IN (1323, 1324) AND regexp_full_match(array_to_string(fields[1:1323], ','), {NUMBER_LIST_PATTERN}))"""

SPARSE_COLUMNS = f"""
    list_filter(range(len(voxels)), lambda i: {is_bright("voxels[i + 1]")})::INT[] AS indices,
    list_filter(voxels, lambda v: {is_bright("v")}) AS intensities
"""


def orient_patches(
    records: str, variants: tuple[str, ...] = tuple(_SOURCE_COORDS_BY_VARIANT)
) -> str:
    """Generate each orientation in `variants` for every patch in `records` that consists of complete slices."""
    variant_queries = (
        f"""SELECT * EXCLUDE (voxels), '{variant}' AS variant, list_transform(range(len(voxels)),
            lambda i: voxels[i // 441 * 441 + 21 * ({row}) + ({column}) + 1]) AS voxels FROM whole"""
        for variant, (row, column) in _SOURCE_COORDS_BY_VARIANT.items()
        if variant in variants
    )
    return f"""(
    WITH whole AS MATERIALIZED (SELECT * FROM {records} WHERE len(voxels) > 0 AND len(voxels) % 441 = 0)
    {" UNION ALL ".join(variant_queries)})"""


def augment_records(records: str) -> str:
    foreground_variants = orient_patches(
        f"(SELECT * FROM {records} WHERE label = 1)",
        tuple(_SOURCE_COORDS_BY_VARIANT)[1:],
    )
    return f"(SELECT *, 'original' AS variant FROM {records} UNION ALL BY NAME SELECT * FROM {foreground_variants})"


def tree_visits(subjects: str, sparse_features: str) -> str:
    """Select every tree node visited by each `subject`, given `(subject, feature, value)` rows for its bright voxels."""
    return f"""(
    WITH RECURSIVE
    known AS MATERIALIZED {sparse_features},
    nodes AS MATERIALIZED (SELECT *, feature + threshold + left_no + right_no IS NULL AS is_leaf FROM model_nodes),
    walk AS (
        SELECT subject, model, tree_no, node_no FROM {subjects}, nodes WHERE node_no = 1
        UNION ALL
        SELECT subject, model, tree_no, if(coalesce(value, 0) <= threshold, left_no, right_no)
        FROM walk JOIN nodes USING (model, tree_no, node_no) LEFT JOIN known USING (subject, feature)
        WHERE NOT is_leaf)
    SELECT * FROM walk JOIN nodes USING (model, tree_no, node_no))"""


def record_visits(records: str, key_columns: str = "file_name, line_no, label") -> str:
    """Select the tree nodes visited by each record, using a struct of `key_columns` as its `subject`."""
    feature_values = f"""(
    SELECT struct_pack({key_columns}) AS subject, unnest(range(1323)) AS feature, unnest(voxels) AS value
    FROM {records})"""
    subjects = f"(SELECT struct_pack({key_columns}) AS subject FROM {records})"
    return tree_visits(
        subjects, f"(SELECT * FROM {feature_values} WHERE {is_bright('value')})"
    )


def model_scores(visits: str) -> str:
    """Aggregate leaf values into a `score` and `prediction` per `subject` and `model`."""
    return f"""(
    SELECT subject, model, sum(if(model = 'RF1', (leaf = 1)::DOUBLE, tree_weight * leaf)) AS score,
           (score > if(model = 'RF1', count(*) / 2, 0))::DOUBLE AS prediction
    FROM (SELECT * RENAME (prediction AS leaf) FROM {visits} WHERE is_leaf) GROUP BY subject, model)"""


def pivot_predictions(predictions: str, key: str) -> str:
    """Pivot predictions to one row per `key` and add the ensemble vote, keeping keys scored by all three models."""
    return f"""(
    SELECT {key}, max(prediction) FILTER (model = 'RF1') AS rf1, max(prediction) FILTER (model = 'BT1') AS bt1,
           max(prediction) FILTER (model = 'BT2') AS bt2, rf1 * bt1 * bt2 AS vote
    FROM {predictions} GROUP BY {key} HAVING vote IS NOT NULL)"""


def ensemble_votes(visits: str) -> str:
    return f"(SELECT unnest(subject), * EXCLUDE (subject) FROM {pivot_predictions(model_scores(visits), 'subject')})"


TEST_VISITS = record_visits(TEST_RECORDS)
TEST_SCORES = (
    f"(SELECT unnest(subject), * EXCLUDE (subject) FROM {model_scores(TEST_VISITS)})"
)
TEST_VOTES = ensemble_votes(TEST_VISITS)
UNLABELED_VOTES = ensemble_votes(record_visits(UNLABELED_RECORDS, "file_name, line_no"))


def ensemble_confusion(scored_records: str) -> str:
    """Compute confusion counts, with one row for each of the three models and one for the ensemble."""
    return f"""(
    SELECT model, {CONFUSION_AGGREGATES}
    FROM (SELECT unnest(['RF1', 'BT1', 'BT2', 'VOTE']) AS model)
    LEFT JOIN (SELECT label, unnest(['RF1', 'BT1', 'BT2', 'VOTE']) AS model,
                      unnest([rf1, bt1, bt2, vote]) AS prediction FROM {scored_records}) USING (model)
    GROUP BY model)"""


VALID_PREDICTIONS = """(
    SELECT * REPLACE (abs(prediction) AS prediction) FROM stored_predictions
    WHERE model IN ('RF1', 'BT1', 'BT2') AND prediction IN (0, 1))"""

LATEST_PREDICTIONS = f"""(
    SELECT * FROM {VALID_PREDICTIONS}
    QUALIFY row_number() OVER (PARTITION BY row_id, model ORDER BY scored_at DESC, prediction DESC) = 1)"""

STORED_VOTES_BY_ROW = pivot_predictions(LATEST_PREDICTIONS, "row_id")
LABELED_VOTES = f"(SELECT * FROM {STORED_VOTES_BY_ROW} JOIN true_labels USING (row_id) WHERE label IN (0, 1))"

VOXELS = "(SELECT DISTINCT * FROM scan_voxels)"

TRACED_VOXELS = """(
    SELECT * EXCLUDE (label) FROM (
        SELECT * FROM trace_marks
        QUALIFY row_number() OVER (PARTITION BY scan_id, z, r, c ORDER BY mark_id DESC) = 1)
    WHERE label = 1)"""

TRACE_DISTANCES = f"""(
    SELECT scan_id, z + dz AS z, r + dr AS r, c + dc AS c, min(greatest(abs(dz), abs(dr), abs(dc)))::INT AS distance
    FROM {TRACED_VOXELS}, range(-2, 3) AS zs(dz), range(-2, 3) AS rs(dr), range(-2, 3) AS cs(dc) GROUP BY ALL)"""

PATCH_OFFSETS = """(
    SELECT feature, feature // 441 - 1 AS dz, feature // 21 % 21 - 10 AS dr, feature % 21 - 10 AS dc
    FROM range(1323) AS features(feature))"""


def _filter_complete_windows(
    voxels: str, axis: str, partition_axes: str, radius: int
) -> str:
    return f"""(
    SELECT scan_id, z, r, c FROM {voxels} QUALIFY count(*) OVER (PARTITION BY scan_id, {partition_axes} ORDER BY {axis}
        RANGE BETWEEN {radius} PRECEDING AND {radius} FOLLOWING) = {2 * radius + 1})"""


_NON_NULL_VOXELS = f"(SELECT * FROM {VOXELS} WHERE intensity IS NOT NULL)"
COMPLETE_VOXELS = _filter_complete_windows(
    _filter_complete_windows(
        _filter_complete_windows(_NON_NULL_VOXELS, "c", "z, r", 10), "r", "z, c", 10
    ),
    "z",
    "r, c",
    1,
)

CENTRE_PATCHES = f"""(
    SELECT centre_id, scan_id, z, r, c, list(intensity::DOUBLE ORDER BY feature) AS voxels
    FROM (SELECT *, z + dz AS at_z, r + dr AS at_r, c + dc AS at_c FROM centres, {PATCH_OFFSETS})
    JOIN (SELECT * RENAME (z AS at_z, r AS at_r, c AS at_c) FROM {_NON_NULL_VOXELS}) USING (scan_id, at_z, at_r, at_c)
    GROUP BY ALL HAVING count(*) = 1323)"""

VOXEL_VOTES = ensemble_votes(
    tree_visits(
        f"(SELECT struct_pack(scan_id, z, r, c) AS subject FROM {COMPLETE_VOXELS})",
        f"""(
    SELECT struct_pack(scan_id, z, r, c) AS subject, feature, value
    FROM (SELECT scan_id, z - dz AS z, r - dr AS r, c - dc AS c, feature, intensity AS value
          FROM {VOXELS}, {PATCH_OFFSETS} WHERE intensity > 20)
    SEMI JOIN {COMPLETE_VOXELS} USING (scan_id, z, r, c))""",
    )
)


def label_confident_voxels(voxels: str) -> str:
    """Select voxels outside the uncertainty zone and add a `label`: 1 if traced, otherwise 0."""
    return f"""(
    SELECT * EXCLUDE (distance), (distance IS NOT NULL)::INT AS label
    FROM {voxels} LEFT JOIN {TRACE_DISTANCES} USING (scan_id, z, r, c) WHERE coalesce(distance, 0) = 0)"""


def find_adjacent_pairs(points: str) -> str:
    """Select all ordered pairs of adjacent points (26-connectivity) as `[z, r, c]` lists `here` and `there`."""
    return f"""(
    SELECT a.scan_id, [a.z, a.r, a.c] AS here, [b.z, b.r, b.c] AS there FROM {points} AS a JOIN {points} AS b
    ON a.scan_id = b.scan_id AND greatest(abs(a.z - b.z), abs(a.r - b.r), abs(a.c - b.c)) = 1)"""


def find_connected_components(points: str) -> str:
    """Assign each point (`here`) to a connected `component`, identified by its lexicographically smallest point."""
    return f"""(
    WITH RECURSIVE
    members AS MATERIALIZED (SELECT scan_id, z, r, c FROM {points}),
    pairs AS MATERIALIZED {find_adjacent_pairs("members")},
    reached AS (
        SELECT scan_id, [z, r, c] AS here, [z, r, c] AS origin FROM members
        UNION
        SELECT scan_id, there, origin FROM reached JOIN pairs USING (scan_id, here) WHERE origin < there)
    SELECT scan_id, here, min(origin) AS component FROM reached GROUP BY ALL)"""
