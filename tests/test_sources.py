import csv
import io
import random
import re
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions import csv as csv_text
from leadflow.sinks.table import Table
from leadflow.sources import (
    crm_pages,
    csv_files,
    downloads,
    flatten,
    landing,
    organizations,
    sheet,
)
from tests import scenario
from tests.helpers import make_df, get_physical_plan, rows, settings, values
from tests.scenario import entry, page, make_response

HEADER = ",".join(schemas.SCRAPED_FIELDS.values())


def landed(spark, *contents):
    records = [
        {"file_id": file_id, "platform": "LinkedIn", "content": text}
        for file_id, text in enumerate(contents)
    ]
    return make_df(spark, schemas.EXPORT_FILES, records)


def test_parse_downloads_matches_python_csv_reader(spark, awkward_tables):
    columns = list(schemas.SCRAPED_FIELDS.values())
    expected = set()
    for file in awkward_tables["export_files"]:
        reader = csv.reader(
            io.StringIO(file["content"].removeprefix("\ufeff"), newline="")
        )
        header, *records = [cells for cells in reader if cells] or [[]]
        for record_no, cells in enumerate(records, 1):
            if set(columns) <= set(header) and len(cells) <= len(header):
                padded = [
                    None if cell in downloads.NULL_TOKENS else cell for cell in cells
                ] + [None] * len(header)
                expected.add(
                    (
                        file["file_id"],
                        record_no,
                        *[padded[header.index(column)] for column in columns[1:]],
                    )
                )
    parsed_df = downloads.parse_downloads(
        make_df(spark, schemas.EXPORT_FILES, awkward_tables["export_files"])
    )
    accepted = rows(
        downloads.accepted_records(parsed_df),
        "file_id",
        "record_no",
        *list(schemas.SCRAPED_FIELDS)[1:],
    )
    assert len(accepted) == len(expected) > 50 and set(accepted) == expected


def test_large_cell_with_escaped_quotes_is_not_truncated(spark):
    headline = 'say "hi",\n' * 100_000
    escaped = headline.replace('"', '""')
    assert values(
        downloads.parse_downloads(landed(spark, f'{HEADER}\n1,Ada,"{escaped}"')),
        "occupation",
    ) == [headline]


def test_malformed_input_is_quarantined_once_with_reason(spark, tmp_path):
    # Synthetic, deliberately malformed files.
    files_df = landed(
        spark, "\n", "name\nAda", f'{HEADER}\n{"," * 10}\n1,"Ada"x\n2,Bo\n3,"Cy'
    )
    quarantine = Table(spark, str(tmp_path / "quarantine"), schemas.QUARANTINE)
    for _ in range(2):
        assert rows(
            downloads.scan_downloads(files_df, quarantine), "record_no", "name"
        ) == [(3, "Bo")]
    assert rows(quarantine.read()) == [
        (0, None, "empty_file", None),
        (1, None, "missing_fields", "name"),
        (2, 1, "too_many_cells", "," * 10),
        (2, 2, "broken_quoting", '1,"Ada"x'),
        (2, 4, "broken_quoting", '3,"Cy'),
    ]


def test_files_in_flat_folder_are_ordered_by_filename_number(spark, tmp_path):
    (tmp_path / "export-10.csv").write_text("later")
    (tmp_path / "export-9.csv").write_text("earlier é", encoding="utf-8")
    files_df = landing.read_download_folder(spark, str(tmp_path), platform="Other")
    assert rows(files_df, "file_id", "platform", "records") == [
        (9, "Other", ["earlier é"]),
        (10, "Other", ["later"]),
    ]


def test_empty_file_is_quarantined_and_platform_name_is_preserved(spark, tmp_path):
    for file_id, (platform, content) in enumerate(
        [("007", ""), ("007", f"{HEADER}\n1,Ada"), ("a%2Fb+c d", "\r\n")]
    ):
        folder = tmp_path / f"platform={platform}/file_id={file_id}"
        folder.mkdir(parents=True)
        (folder / "export.csv").write_text(content)
    parsed_df = downloads.parse_downloads(
        landing.read_download_folder(spark, str(tmp_path))
    )
    assert rows(parsed_df, "file_id", "platform", "reason") == [
        (0, "007", "empty_file"),
        (1, "007", None),
        (2, "a/b+c d", "empty_file"),
    ]
    assert values(
        landing.read_download_folder(spark, str(tmp_path), "007", only_platform=True),
        "file_id",
    ) == [0, 1]


def test_restore_writes_one_file_per_download_without_per_file_folders(spark, tmp_path):
    contents = [f"name\r\nZoë {number}" for number in range(100)]
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        landing.restore_downloads(
            landed(spark, *contents), f"file://{tmp_path}/landing"
        )
    created_paths = list((tmp_path / "landing").rglob("*"))
    written_contents = [path.read_bytes() for path in created_paths if path.is_file()]
    assert sorted(written_contents) == sorted(
        f"{content}\n".encode() for content in contents
    )
    # One folder for the platform, with one subfolder per task.
    assert len(created_paths) - len(written_contents) == 1 + 4


@pytest.mark.parametrize("mounted", [True, False])
def test_restore_preserves_file_ids_and_platforms_on_any_filesystem(
    spark, tmp_path, mounted
):
    mount_table = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared", tmp_path.as_uri()
    )
    folder = f"{tmp_path if mounted else f'viewfs://{mount_table}/shared'}/new landing"
    # Synthetic downloads that cover edge cases.
    archive = [
        (-7, "007", "below zero"),
        (0, "", None),
        (1, None, "no platform"),
        (7, "../a+b %2F*/file_id=3", "é"),
        (2**63 - 1, "007", "twice"),
        (2**63 - 1, "007", "twice"),
    ]
    records = [
        dict(zip(["file_id", "platform", "content"], download)) for download in archive
    ]
    landing.restore_downloads(make_df(spark, schemas.EXPORT_FILES, records), folder)
    assert rows(
        landing.read_download_folder(spark, folder), "file_id", "platform", "records"
    ) == [
        (-7, "007", ["below zero"]),
        (0, "", []),
        (1, "", ["no platform"]),
        (7, "../a+b %2F*/file_id=3", ["é"]),
        (2**63 - 1, "007", ["twice", "twice"]),
    ]


def test_restore_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        landing.restore_downloads(landed(spark, HEADER), str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.fixture
def cut_finely(spark, monkeypatch, tmp_path):
    """Return a function that writes files and reads them back with three-line chunks and 700-byte input splits."""
    monkeypatch.setattr(csv_files, "LINES_PER_CHUNK", 3)

    def read_in_chunks(*contents):
        for file_id, content in enumerate(contents):
            (tmp_path / f"export {file_id}.csv").write_bytes(content.encode())
        with settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": "700",
                "spark.sql.files.openCostInBytes": "0",
            },
        ):
            return landing.read_download_folder(spark, str(tmp_path))

    return read_in_chunks


def number_records(chunks_df):
    exploded_df = chunks_df.select("*", F.posexplode("records").alias("at", "text"))
    return exploded_df.select(
        "file_id", F.expr("records_before + at").alias("number"), "text"
    )


def test_chunked_read_matches_whole_file_read(spark, awkward_tables, cut_finely):
    contents = [file["content"] for file in awkward_tables["export_files"]]
    files_df = landed(spark, *contents)
    chunks_df = cut_finely(*contents)
    assert chunks_df.count() > files_df.count()
    assert rows(downloads.parse_downloads(chunks_df)) == rows(
        downloads.parse_downloads(files_df)
    )


def test_bare_quotes_and_quoted_newlines_match_python_csv_reader(cut_finely):
    rng = random.Random(1)
    choices = [
        'Sells 27" screens',
        '"two\nlines"',
        '"a ""b"",\r\n\n""c"""',
        '"' + "long\n" * 9 + '"',
        '""',
        "plain",
        "😀",
    ]
    content = "".join(
        ",".join(rng.choices(choices, k=3)) + rng.choice(["\n", "\r\n"])
        for _ in range(150)
    )
    chunks_df = cut_finely(content)
    expected = list(enumerate(csv.reader(io.StringIO(content, newline=""))))
    assert rows(number_records(chunks_df), "number", csv_text.cells("text")) == expected
    assert max(map(len, values(chunks_df, "records"))) <= 3


def test_chunking_malformed_csv_preserves_records_and_bounds_chunk_size(
    spark, cut_finely
):
    # Synthetic, deliberately malformed files.
    rng = random.Random(2)
    contents = [
        "".join(rng.choices(['"', '""', ",", "\n", "\n", "\n", "\r", "a"], k=50))
        for _ in range(120)
    ]
    contents += [
        stray_quote_line + "plain,line\n" * 200
        for stray_quote_line in ('a 27" screen\n', 'x,"never closed\n')
    ]
    chunks_df = cut_finely(*contents)
    expected = rows(
        landed(spark, *contents), "file_id", F.posexplode(csv_text.records("content"))
    )
    assert rows(number_records(chunks_df)) == expected
    assert max(map(len, values(chunks_df.filter("file_id >= 120"), "records"))) <= 3


@pytest.mark.parametrize("names", [["export.csv"], ["a-1.csv", "b-01.csv"]])
def test_files_without_unique_number_are_rejected(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).write_text(HEADER)
    with pytest.raises(ValueError, match="no number of its own"):
        landing.read_download_folder(spark, str(tmp_path))


def test_read_sheet_preserves_header_blanks_and_order(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        'link,post,id\np/1,"Q""A,\nlive", 7\np/1,Again,8\np/2\n,,\n'
    )
    sheet_df = sheet.read_sheet(spark, f"{tmp_path}/sheet.csv")
    assert rows(sheet.listed_posts(sheet_df)) == [
        ("", "", ""),
        ("link", "id", "post"),
        ("p/1", " 7", 'Q"A,\nlive'),
        ("p/2", "", ""),
    ]


def test_sheet_round_trips_through_csv(spark, tmp_path):
    cells = [
        "",
        " ",
        "#1",
        "NA",
        'a "b"',
        '"',
        "c\\",
        "d,e",
        "f\ng",
        "h\r\ni",
        "j\rk",
        "\U0001f600",
    ]
    grid = zip(cells, cells[1:] + cells[:1], cells[2:] + cells[:2])
    records = [
        dict(zip(schemas.POST_LINKS.names, (-i, *row))) for i, row in enumerate(grid)
    ]
    original_df = make_df(spark, schemas.POST_LINKS, records)
    sheet.write_sheet_grid(original_df, f"{tmp_path}/sheet.csv")
    reloaded_df = sheet.read_sheet(spark, f"{tmp_path}/sheet.csv")
    actual, expected = (
        df.orderBy("link_seq").drop("link_seq").collect()
        for df in (reloaded_df, original_df)
    )
    assert actual == expected


def test_read_entries_filters_by_list_and_requested_properties(spark):
    pages_df = make_df(
        spark,
        schemas.CRM_PAGES,
        [*scenario.CRM_PAGES, page(3, entry(9), fetch_id=2, list_id="57")],
    )
    entries_df = crm_pages.read_entries(pages_df, "246", ["hs_linkedin_url"])
    assert rows(
        entries_df, "vid", crm_pages.entry_link(), crm_pages.entry_property("email")
    ) == [
        (1, "in/ada", None),
        (2, "", None),
        (3, "in/BO", None),
        (4, "in/ed", None),
    ]


@pytest.mark.parametrize(
    "later_pages, verdict",
    [
        ([], "unfinished"),
        ([page(2, entry(5))], "missing_page"),
        ([page(1, status=502), page(2, entry(5))], "bad_status"),
        ([page(1, body='{"contacts":[')], "bad_body"),
        ([page(1, body='{"has-more":true}')], "no_cursor"),
    ],
)
def test_incomplete_fetch_raises_unless_allow_partial(spark, later_pages, verdict):
    pages_df = make_df(spark, schemas.CRM_PAGES, [scenario.CRM_PAGES[0], *later_pages])
    with pytest.raises(crm_pages.IncompleteFetchError, match=verdict):
        crm_pages.read_entries(pages_df, "246")
    assert values(
        crm_pages.read_entries(pages_df, "246", allow_partial=True), "vid"
    ) == [1, 2]


def test_other_list_bodies_are_scanned_only_when_fetch_spans_lists(
    dataset, monkeypatch
):
    original_write = DataFrameWriter.parquet
    plans = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: plans.append(get_physical_plan(self._df))
        or original_write(self, path),
    )

    def read_pages(*pages):
        data = dataset(crm_pages=pages)
        with settings(data.spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            listing = crm_pages.read_listing(
                data["crm_pages"], "246", [], allow_partial=True
            )
        other_list_scan = re.search(
            r"Not\(EqualTo\(list_id,246\)\).*body:string", "".join(plans)
        )
        return values(listing.entries, "vid"), listing.count(), bool(other_list_scan)

    first_page = page(0, entry(1), more=True)
    last_page = page(2, entry(3))
    assert read_pages(
        first_page, page(1, entry(2)), page(0, entry(9), fetch_id=2, list_id="57")
    ) == ([1, 2], 2, False)
    assert read_pages(first_page, page(1, entry(2), list_id="57"), last_page) == (
        [1, 3],
        2,
        True,
    )
    assert read_pages(first_page, page(1, body="<html>", list_id="57"), last_page) == (
        [1],
        1,
        True,
    )


def test_read_entries_raises_for_list_without_pages(spark):
    with pytest.raises(crm_pages.IncompleteFetchError, match="no page"):
        crm_pages.read_entries(
            make_df(spark, schemas.CRM_PAGES, scenario.CRM_PAGES), "2460"
        )


def test_write_wide_preserves_values_when_column_names_collide(spark, tmp_path):
    names = ["Email", "email", "email_", "position", "a.b `c`", "", "VID"]
    pages_df = make_df(
        spark,
        schemas.CRM_PAGES,
        [page(0, {**entry(7, **{name: f"<{name}>" for name in names})})],
    )
    entries_df = crm_pages.read_entries(pages_df)
    for width, n_groups in [(1000, 1), (3, 3)]:
        groups = flatten.write_wide(entries_df, f"{tmp_path}/wide-{width}", width)
        actual = rows(flatten.unpivot_non_null(*groups), "column_name", "value")
        assert len(groups) == n_groups and actual == sorted(
            [("vid", "7"), *[(name, f"<{name}>") for name in names]]
        )


def test_write_wide_supports_more_than_ten_thousand_properties(spark, tmp_path):
    properties_expr = "map_from_entries(transform(sequence(1, 10001), n -> (concat('p', n), string(n)))) AS properties"
    entries_df = spark.sql(
        f"SELECT 1 AS fetch_id, 0 AS page_no, 0 AS position, 7 AS vid, {properties_expr}"
    )
    unpivoted_df = flatten.unpivot_non_null(
        *flatten.write_wide(entries_df, f"{tmp_path}/wide")
    )
    assert dict(rows(unpivoted_df, "column_name", "value")) == {
        "vid": "7",
        **{f"p{n}": str(n) for n in range(1, 10002)},
    }


def test_selects_latest_response_containing_an_organization(spark):
    responses = [
        make_response(1, "a", {"organization": {"name": "Old", "state": "Ohio"}}),
        make_response(
            2,
            "a",
            {
                "organization": {
                    "name": "New",
                    "total_funding": 1.005,
                    "annual_revenue": "undisclosed",
                }
            },
        ),
        make_response(3, "a", {"error": "slow down"}),
        make_response(4, "a", {"organization": None}),
        make_response(5, "a", "Service unavailable"),
    ]
    responses_df = make_df(spark, schemas.ORG_RESPONSES, responses)
    outcomes = dict(
        rows(organizations.parse_responses(responses_df), "response_id", "outcome")
    )
    assert outcomes == {1: "found", 2: "found", 3: "error", 4: "empty", 5: "unreadable"}
    latest_df = organizations.get_latest_organizations(responses_df)
    assert rows(latest_df) == [
        ("a", "New", None, Decimal("1.01"), None, None, None, None)
    ]
