"""End-to-end CLI tests, from catalog sync to search responses."""

import json

import pytest

from cinefold.cli import parse_arguments
from cinefold.plans.answer import RESPONSES
from cinefold.sources import requests
from cinefold.sources.bulk import read_bulk_files
from cinefold.sources.collection import DOCUMENTS
from cinefold.sources.store import Store
from tests.support import assert_same_rows, collect_records


@pytest.fixture
def cinefold(spark, capsys):
    def run(command_line):
        args = parse_arguments(command_line.split())
        args.run(spark, args)
        return capsys.readouterr().out.strip()

    return run


def test_sync_index_and_search(spark, cinefold, four_films_dir, tmp_path):
    sync_cmd = f"sync --source {four_films_dir} --target {tmp_path}/documents --state {tmp_path}/marks"
    assert (
        cinefold(f"{sync_cmd} --start-date 2024-01-01T01:30") == "2 documents refreshed"
    )
    assert cinefold(sync_cmd) == "0 documents refreshed"
    cinefold(f"repair --source {four_films_dir} --target {tmp_path}/documents")
    assert len(cinefold(f"compact --target {tmp_path}/documents").splitlines()) == 1

    requests.create_requests_df(
        spark, [requests.match("title", "the lamps")]
    ).write.parquet(f"{tmp_path}/requests")
    cinefold(f"index --collection {tmp_path}/documents --target {tmp_path}/index")
    cinefold(
        f"search --index {tmp_path}/index --requests {tmp_path}/requests --target {tmp_path}/responses"
    )
    assert [
        row["hit_ids"]
        for row in collect_records(
            Store(spark, f"{tmp_path}/responses").read(RESPONSES)
        )
    ] == [["f2"]]


def test_export_prints_output_folder(spark, cinefold, four_films_dir, tmp_path):
    output = json.loads(
        cinefold(
            f"export --source {four_films_dir} --target {tmp_path} --index-name films"
        )
    )
    assert [
        row["index_name"]
        for row in collect_records(read_bulk_files(spark, output["folder"]))
    ] == ["films"] * 4


def test_batch_and_streaming_loads_store_same_documents(
    spark, cinefold, awkward_dir, tmp_path
):
    submissions_path = f"{awkward_dir}/raw_documents.parquet"
    cinefold(f"load --submissions {submissions_path} --target {tmp_path}/loaded")
    cinefold(
        f"stream-documents --feed {submissions_path} --checkpoint {tmp_path}/progress --target {tmp_path}/streamed"
    )
    assert_same_rows(
        *(
            Store(spark, f"{tmp_path}/{name}").read(DOCUMENTS)
            for name in ("loaded", "streamed")
        )
    )
