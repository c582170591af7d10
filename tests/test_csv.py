"""Tests for lossless CSV round trips, whole-file and split reads, and folder ingestion. All data is synthetic."""

import gzip
import logging
import random
import re
from datetime import date

import pytest

from tests.awkward_tables import CITIES
from tests.support import assert_same_rows
from tillhouse.functions.csv_fields import MISSING_VALUE_MARKERS
from tillhouse.schemas import INTEGER, TEXT
from tillhouse.session import create_small_df, temporary_settings
from tillhouse.sources.csv_output import read_bulk_files, write_bulk_files

COLUMNS = {"id": INTEGER, "city": TEXT, "note": TEXT}


def override_split_size(spark, size: str):
    return temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": size})


def read_line_by_line(lines: list[str]) -> list[tuple[str, bool]]:
    """Split lines into ``(record, is_ambiguous)`` pairs using a naive reference implementation."""
    field_pattern = r'(?:"(?:[^"]|"")*+"|[^,"\n]*+)'
    is_valid_record, records, start = (
        re.compile(f"{field_pattern}(?:,{field_pattern})*").fullmatch,
        [],
        0,
    )
    while start < len(lines):
        end = start
        while end < len(lines) and is_valid_record(
            "\n".join(lines[start : end + 1]) + '"'
        ):
            end += 1
        if end == start or is_valid_record("\n".join(lines[start : end + 1])):
            records.append(("\n".join(lines[start : end + 1]), False))
        elif end < len(lines) and (
            is_valid_record(lines[end]) or is_valid_record(lines[end] + '"')
        ):
            end -= 1
            records += [(line, False) for line in lines[start : end + 1]]
        else:
            records += [(line, True) for line in lines[start : end + 1]]
        start = end + 1
    return [record for record in records if record[0]]


def nullify_missing_values(row: tuple) -> tuple:
    return tuple(None if value in MISSING_VALUE_MARKERS else value for value in row)


def generate_random_rows(num_rows: int, text_values=CITIES[:-1]) -> list[tuple]:
    rng = random.Random(num_rows)
    return [
        (row_id, rng.choice(text_values), rng.choice(text_values))
        for row_id in range(num_rows)
    ]


def test_bulk_file_round_trip_preserves_leading_bom(spark, tmp_path):
    df = create_small_df(
        spark, [("\ufeffa", None), ("\ufeff", 1)], "name string, n bigint"
    ).coalesce(1)
    write_bulk_files(df, str(tmp_path / "bulk"))
    assert (
        next(tmp_path.glob("bulk/part-*")).read_text(encoding="utf-8")
        == '"\ufeffa",\\N\n"\ufeff",1\n'
    )
    assert_same_rows(read_bulk_files(spark, str(tmp_path / "bulk"), df.schema), df)
