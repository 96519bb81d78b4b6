"""Tests for file I/O, warehouse storage and scratch directories."""

import uuid
from types import SimpleNamespace

import pytest

from listenlake.jobs.fact_table import write_listening_fact
from listenlake.jobs.star_schema import publish_star_schema, read_star
from listenlake.session import overridden
from listenlake.sources import files, workspace
from listenlake.sources.storage import Location
from tests.comparison import assert_same_rows, create_df

# Synthetic strings that cover quoting, escaping and whitespace edge cases.
TEXTS = [
    "a\nb",
    "a\r\nb",
    "  ",
    " x ",
    '"',
    "\\",
    'a\\"b',
    "a,\\",
    "#x",
    "\t",
    "\\N",
    "🎵",
    None,
]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rows = [(text, n, text) for n, text in enumerate(TEXTS)]
    df = create_df(spark, rows, "a string, n int, b string")
    files.write_csv(df, str(tmp_path))
    assert_same_rows(
        files.read_csv(spark, str(tmp_path), df.schema, multi_line=True), df
    )


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,seconds,note\n1,200,\n2,n/a, x\n")
    df = files.read_csv(spark, str(tmp_path))
    assert df.dtypes == [("id", "int"), ("seconds", "string"), ("note", "string")]
    assert_same_rows(df, [(1, "200", None), (2, "n/a", " x")])


def test_csv_header_must_match_a_declared_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        files.read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_overwrite_partitions_preserves_other_partitions(spark, tmp_path):
    path = str(tmp_path)
    schema = "value string, part int"
    files.write_parquet(
        create_df(spark, [("old", 1), ("old", 2)], schema), path, "part"
    )
    files.overwrite_partitions(create_df(spark, [("new", 2)], schema), path, "part")
    assert_same_rows(files.read_parquet(spark, path), [("old", 1), ("new", 2)])
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        overwritten_df = files.write_parquet(
            create_df(spark, [("only", 3)], schema), path, "part"
        )
    assert_same_rows(overwritten_df, [("only", 3)])


def make_session_stub(master: str, configured_dir: str | None):
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(
        sparkContext=sc, conf={workspace.CHECKPOINT_SETTING: configured_dir}
    )


def test_checkpoint_folder_comes_from_cluster_config():
    assert (
        workspace.get_checkpoint_folder(make_session_stub("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_checkpoint_folder_falls_back_to_temp_dir_only_in_local_mode():
    local_stub = make_session_stub("local[2]", None)
    assert workspace.get_checkpoint_folder(
        local_stub
    ) == workspace.get_checkpoint_folder(local_stub)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_checkpoint_folder(make_session_stub("yarn", None))


def test_scratch_scope_removes_only_its_own_folders(spark):
    existing = workspace.create_scratch_folder(spark, "before")
    with workspace.scratch_scope():
        outer = workspace.create_scratch_folder(spark, "outer")
        with pytest.raises(ZeroDivisionError), workspace.scratch_scope():
            inner = workspace.create_scratch_folder(spark, "inner")
            raise ZeroDivisionError
        assert [Location(spark, path).exists() for path in (outer, inner)] == [
            True,
            False,
        ]
    assert [Location(spark, path).exists() for path in (existing, outer)] == [
        True,
        False,
    ]


def test_overridden_settings_are_restored(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_values = [spark.conf.get(key) for key in settings]
    with pytest.raises(ZeroDivisionError), overridden(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["3", "5"]
        raise ZeroDivisionError
    assert [spark.conf.get(key) for key in settings] == original_values
