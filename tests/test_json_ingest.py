"""Ingestion of JSON job records with schema drift. The invalid lines are synthetic test data."""

from __future__ import annotations

import gzip
from pathlib import Path

from pyspark.sql.types import StructType

from modelyard.plans.jobs.ingest import jobs_json_ingest
from modelyard.sources.folders import TableFolder
from modelyard.sources.json_records import parse_records
from modelyard.sources.tables import literal_table
from tests.support import assert_same_rows

DEEPLY_NESTED_JSON = '{"a":' * 40 + "1" + "}" * 40

VALID_LINES = {
    '{"job_id": 1, "settings": {"name": "é😀\\n", "timeout_seconds": 0, "tags": {"a": null}}}': (
        1,
        "é😀\n",
        0,
        None,
        [],
    ),
    ' {"job_id": 2, "settings": null, "region": "north"} ': (2, None, None, None, []),
    '{"job_id": 3, "settings": {"name": "", "schedule": {"quartz_cron_expression": "0 *", "zone": "UTC"}}}': (
        *(3, "", None, "0 *"),
        ["schedule.zone=UTC"],
    ),
    '{"job_id": 4, "settings": {"queue": {"enabled": true, "x": {}}, "Name": null, "tasks": [1.5, {"key": "a"}]}}': (
        *(4, None, None, None),
        ["Name=null", "queue.enabled=true", "tasks[0]=1.5", "tasks[1].key=a"],
    ),
    f'{{"job_id": 5, "settings": {DEEPLY_NESTED_JSON}}}': (
        5,
        None,
        None,
        None,
        [".".join("a" * 40) + "=1"],
    ),
    '{"settings": {"run_as.id": 1, "run_as": {"id": 2}}}': (
        None,
        None,
        None,
        None,
        ["run_as.id#1=2", "run_as.id=1"],
    ),
}
TYPE_MISMATCH_LINES = {
    '{"job_id": 11, "settings": {"timeout_seconds": "60"}}': (
        11,
        "settings.timeout_seconds",
    ),
    '{"job_id": 12, "settings": {"timeout_seconds": 1.5}}': (
        12,
        "settings.timeout_seconds",
    ),
    '{"job_id": 13, "settings": {"timeout_seconds": 3000000000}}': (
        13,
        "settings.timeout_seconds",
    ),
    '{"job_id": 14, "settings": {"name": 7}}': (14, "settings.name"),
    '{"job_id": 15, "settings": {"continuous": {"enabled": "true"}}}': (
        15,
        "settings.continuous.enabled",
    ),
    '{"job_id": 16, "settings": {"tags": {"team": ["a"]}}}': (16, "settings.tags.team"),
    '{"job_id": 17, "settings": []}': (17, "settings"),
    '{"job_id": "x"}': (None, "job_id"),
}
MALFORMED_LINES = [
    '{"job_id": 21',
    '{"job_id": 22} {}',
    '{"job_id": 23}, 5]',
    '{"a": 1, "a": 2}',
    "[{}]",
    "null",
    "",
]


def test_every_line_is_loaded_or_quarantined_with_its_reason(spark, workspace):
    partition_dir = Path(workspace.data, "jobs.json", "day=1")
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.json").write_bytes(
        "\n".join([*MALFORMED_LINES, *VALID_LINES]).encode()
        + b'\n{"creator_user_name": "\xff"}\n'
    )
    (partition_dir / "b.json.gz").write_bytes(
        gzip.compress("\r\n".join(TYPE_MISMATCH_LINES).encode())
    )
    expected = [
        *(("loaded", *fields) for fields in VALID_LINES.values()),
        *(
            ("bad_type", job_id, None, None, None, None)
            for job_id, _ in TYPE_MISMATCH_LINES.values()
        ),
        *[("malformed", None, None, None, None, None)] * (len(MALFORMED_LINES) + 1),
    ]
    assert_same_rows(
        jobs_json_ingest(spark, workspace.data, output_dir=workspace.output), expected
    )

    folder = TableFolder(spark, f"{workspace.output}/ingested_jobs")
    assert folder.notes == {
        "lines": len(expected),
        "loaded": len(VALID_LINES),
        "quarantined": len(expected) - len(VALID_LINES),
    }
    reasons = [
        (line, f"{path} has another type")
        for line, (_, path) in TYPE_MISMATCH_LINES.items()
    ]
    reasons += [(line, "not one JSON object") for line in MALFORMED_LINES]
    assert_same_rows(
        folder.read("quarantine")
        .filter("is_valid_utf8(line)")
        .select("line", "reason"),
        reasons,
    )
    extra_fields_df = (
        folder.read("jobs")
        .filter("job_id IN (2, 4)")
        .selectExpr(
            "variant_get(extra_settings['queue'], '$.enabled', 'boolean')",
            "string(extra_fields['region'])",
        )
    )
    assert_same_rows(extra_fields_df, [(None, "north"), (True, None)])


def test_validates_structs_nested_in_arrays(spark):
    lines = [
        '{"points": [{"value": 1}, null, {"value": 2e3, "unit": "s"}]}',
        '{"points": [{}, {"value": "NaN"}]}',
    ]
    schema = StructType.fromDDL("points ARRAY<STRUCT<value: DOUBLE>>")
    parsed = parse_records(literal_table(spark, zip(lines), "line STRING"), schema)
    expected = [
        ("loaded", 1.0, ["points[2].unit"], None),
        ("bad_type", None, [], "points[1].value has another type"),
    ]
    assert_same_rows(
        parsed.selectExpr(
            "status", "record.points[0].value", "map_keys(unknown)", "reason"
        ),
        expected,
    )
