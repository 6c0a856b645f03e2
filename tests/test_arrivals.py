"""Tests that a stream validates each landed file once. The invalid files are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from basketloom.cli import main
from basketloom.sources.schemas import SCHEMAS
from basketloom.sources.storage import Folder
from basketloom.sources.tables import SchemaMismatchError
from basketloom.streaming.batches import validate_new_files
from basketloom.streaming.upserts import activity_table
from tests.rows import event
from tests.support import make_arrow_table, collect_sorted_rows


@pytest.fixture
def folder(spark, tmp_path) -> Path:
    (folder := tmp_path / "landing" / "app_events").mkdir(parents=True)
    return folder


def land(folder: Path, *users: str, without: tuple[str, ...] = ()) -> None:
    for user in users:
        pq.write_table(
            make_arrow_table("app_events", [event(user_id=user)]).drop_columns(
                list(without)
            ),
            folder / user,
        )


def test_invalid_file_fails_stream_until_fixed_without_revalidating_old_files(
    spark, folder, tmp_path, monkeypatch
):
    read_tail, opened_files = Folder.read_tail, set()

    def read_tail_spy(file, size):
        opened_files.add(Path(file.path).name)
        return read_tail(file, size)

    def run_stream() -> list[tuple]:
        main(
            [
                "stream",
                "--table",
                "funnel_activity",
                "--landing",
                str(folder.parent),
                "--target",
                f"{tmp_path}/live",
            ]
        )
        return collect_sorted_rows(
            activity_table(spark, f"{tmp_path}/live/funnel_activity").read(), "user_id"
        )

    land(folder, "a")
    assert run_stream() == [("a",)]
    monkeypatch.setattr(Folder, "read_tail", read_tail_spy)
    land(folder, "b")
    land(folder, "c", without=("event_name",))
    for _ in range(2):
        with pytest.raises(
            SchemaMismatchError, match="event_name should be string but is missing"
        ):
            run_stream()
    land(folder, "c")
    assert run_stream() == [("a",), ("b",), ("c",)] and opened_files == {"b", "c"}


def test_files_are_validated_once_per_declared_schema(
    spark, folder, tmp_path, monkeypatch
):
    def validate() -> int:
        return validate_new_files(
            spark, "app_events", str(folder), f"{tmp_path}/ledger"
        )

    assert validate() == 0
    land(folder, *(f"{i}% of it" for i in range(40)))
    assert (validate(), validate()) == (40, 0)
    monkeypatch.setitem(
        SCHEMAS, "app_events", f"{SCHEMAS['app_events']}, channel string"
    )
    with pytest.raises(SchemaMismatchError, match="first of 40 faulty files"):
        validate()
