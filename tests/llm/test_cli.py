"""Test the corpus CLI against files on disk. The crawl records are synthetic, and one is truncated."""

import pytest

from tests.llm.corpus import table
from tests.llm.test_warc import PAGE, PAGE_TEXT, response
from tests.support import collect_sorted_rows
from tillhouse.llm.cli import main
from tillhouse.llm.web.warc import parse_record, read_records


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "SimHash fingerprint" in capsys.readouterr().out


def test_run_writes_full_output_and_does_not_overwrite(spark, tmp_path):
    table(spark, [(1, "a"), (2, "a"), (3, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    command = [
        "run",
        "exact_dedup",
        str(tmp_path),
        "--output",
        str(tmp_path / "groups"),
    ]
    assert [main(command), main(command)] == [0, 1]
    assert collect_sorted_rows(
        spark.read.parquet(command[-1]).select("doc_id", "keep_id")
    ) == [(1, 2), (2, 2), (3, 3)]


def test_run_rejects_option_for_another_job(tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "exact_dedup", str(tmp_path), "--shard-dir", str(tmp_path)])


def test_derive_writes_archives_that_reference_source_records(spark, tmp_path):
    page = response(PAGE.encode())
    image = response(b"\x89PNG", "Content-Type: image/png")
    (tmp_path / "crawl.warc").write_bytes(page + image + page[:-40])
    assert main(["derive", str(tmp_path / "crawl.warc"), str(tmp_path / "out")]) == 0

    def read_output_records(record_type: str) -> list:
        return [
            parse_record(bytes(row.record))
            for row in read_records(
                spark, str(tmp_path / "out" / record_type)
            ).collect()
        ]

    [conversion] = read_output_records("conversion")
    assert conversion.body.decode() == PAGE_TEXT
    assert (
        conversion.by_name()["warc-refers-to"]
        == parse_record(page).by_name()["warc-record-id"]
    )
    assert len(read_output_records("metadata")) == 2
    index_df = spark.read.parquet(str(tmp_path / "out" / "index"))
    assert collect_sorted_rows(
        index_df.where("problem IS NOT NULL").select("position")
    ) == [(2,)]
