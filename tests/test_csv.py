"""Tests for CSV reads, exports and drop-folder ingestion. All malformed data is synthetic."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_shop import NAMES
from tests.support import assert_rows_equal, parse_datetime, create_df, fetch_sql_rows
from tillworks.plans.csv_intake import LANDING_SCHEMAS, ingest_csv_files
from tillworks.queries import storage
from tillworks.schemas import TABLE_SCHEMAS
from tillworks.sources.csv import read_csv, read_csv_text, write_csv
from tillworks.sources.csv_drops import read_drop_folder

EDGE_CASE_STRINGS = [
    *NAMES,
    None,
    " ",
    '"',
    '""',
    '\\"',
    ",",
    "#",
    "\n",
    "a\rb",
    'a\n\n"b"\n,c',
    "\x00",
]

# (field value, multi_line option)
READER_CASES = [("one line", False), ("one line", True), ("two\nlines", True)]

# Case name -> (header, records, multi_line option, expected values of column b)
MALFORMED_CSV_CASES = {
    "unquoted quote": ("a,b\n", '1,5" pipe\n', False, ['5" pipe']),
    "LF header, CRLF records": ("a,b\n", "1,x\r\n2,y\r\n", False, ["x", "y"]),
    "CRLF header, one LF record": ("a,b\r\n", "1,x\n2,y\r\n", False, ["x", "y"]),
    "line of spaces": ("a,b\n", "1,x\n   \n", False, ["x"]),
    "CR line ends": ("a,b\r", "1,x\r2,y\r", False, ["x", "y"]),
    "quoted CRLF": ("a,b\r\n", '1,"x\r\ny"\r\n', True, ["x\ny"]),
}


@pytest.fixture
def csv_file(tmp_path):
    def write_file(content: str, name: str = "file.csv") -> str:
        (tmp_path / name).write_bytes(content.encode())
        return str(tmp_path / name)

    return write_file


def parse_landed_files(folder):
    files = fetch_sql_rows(
        folder, "SELECT file_id, dataset, content FROM shop_csv_files"
    )
    return [
        (file_id, dataset, *brute_force.parse_csv(text))
        for file_id, dataset, text in files
    ]


def test_export_round_trips(spark, tmp_path):
    rows = [
        (
            text,
            2**62 + n,
            12345678.9 / 10**n,
            n % 2 == 0,
            parse_datetime("2025-03-09 02:30:00.000001"),
            text,
        )
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    schema = "a string, n bigint, x double, flag boolean, t timestamp_ntz, z string"
    df = create_df(spark, schema, [*rows, (None,) * 6])
    write_csv(df, str(tmp_path))
    assert_rows_equal(
        read_csv(spark, str(tmp_path), df.schema, missing_tokens=(), multi_line=True),
        df,
    )


@pytest.mark.parametrize(("text", "multi_line"), READER_CASES)
def test_compressed_export_is_smaller_and_round_trips(
    spark, tmp_path, text, multi_line
):
    df = create_df(
        spark, "n bigint, text string", [(n, text * 5) for n in range(1_000)]
    ).coalesce(2)
    sizes = {}
    for codec in ("none", "gzip"):
        write_csv(df, str(tmp_path / codec), compression=codec)
        sizes[codec] = sum(
            part.stat().st_size for part in (tmp_path / codec).glob("part-*")
        )
    assert sizes["gzip"] < sizes["none"] / 4
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "gzip"), df.schema, multi_line=multi_line), df
    )


def test_export_splits_large_partition_into_multiple_files(spark, tmp_path):
    write_csv(spark.range(450_000, numPartitions=1), str(tmp_path))
    df = read_csv_text(spark, str(tmp_path), multi_line=True)
    rows_per_file_df = (
        df.select(F.input_file_name().alias("part")).groupBy("part").count()
    )
    assert_rows_equal(
        rows_per_file_df.select("count"), [(200_000,), (200_000,), (50_000,)]
    )


def test_columns_are_matched_by_header_name(spark, csv_file):
    path = csv_file(
        '\ufeffnote,name,Email,customer_id,country\nkept,"a ""q"", b",x,3.0,NA\n'
    )
    df = read_csv(spark, path, TABLE_SCHEMAS["customers"])
    assert df.columns == [*TABLE_SCHEMAS["customers"].names, "note"]
    assert_rows_equal(df, [(3, 'a "q", b', None, None, None, None, None, "kept")])


def test_types_are_inferred_without_schema(spark, csv_file):
    df = read_csv(
        spark, csv_file("n,x,flag,day,none\n1,1,True,2025-01-01,\nNA,2.5,false,,null\n")
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert_rows_equal(
        df, [(1, 1.0, True, "2025-01-01", None), (None, 2.5, False, None, None)]
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_file_is_read_in_multiple_partitions(spark, configure, csv_file, ending):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "37",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    single_line_values = [
        text for text in EDGE_CASE_STRINGS if not {"\r", "\n"} & set(text or "")
    ]
    rows = [(str(n), text) for n, text in enumerate(single_line_values * 3)]
    lines = [
        f"{n}," + ("" if s is None else '"' + s.replace('"', '""') + '"')
        for n, s in rows
    ]
    path = csv_file(ending.join(["\ufeffn,text", *lines, "", ""]))
    df = read_csv_text(spark, path)
    assert df.columns == ["n", "text"]
    assert df.rdd.getNumPartitions() > 4
    assert_rows_equal(df, rows)


@pytest.mark.parametrize("case", MALFORMED_CSV_CASES)
def test_malformed_csv_parsing_is_independent_of_partition_count(
    spark, configure, csv_file, case
):
    configure({"spark.sql.files.maxPartitionBytes": "101"})
    header, records, multi_line, expected = MALFORMED_CSV_CASES[case]
    for repeats in (1, 50):
        df = read_csv_text(
            spark, csv_file(header + records * repeats), multi_line=multi_line
        )
        assert sorted(row.b for row in df.collect()) == sorted(expected * repeats)


def test_bare_carriage_return_is_preserved_in_quoted_field(spark, csv_file):
    df = read_csv_text(spark, csv_file('n,text\n1,"a\rb"\n'), multi_line=True)
    assert_rows_equal(df, [("1", "a\rb")])


@pytest.mark.parametrize("record", ['1,"two\nlines"', '"two\nlines",1'])
def test_embedded_newline_raises_without_multi_line(spark, csv_file, record):
    with pytest.raises(Exception, match="undeclared line break"):
        read_csv_text(spark, csv_file(f"a,b\n{record}\n")).collect()


@pytest.mark.parametrize(("text", "multi_line"), READER_CASES)
def test_missing_trailing_fields_are_null(spark, csv_file, text, multi_line):
    df = read_csv_text(
        spark, csv_file(f'a,b\n1,"{text}"\n"2,3"\n'), multi_line=multi_line
    )
    assert_rows_equal(df, [("1", text), ("2,3", None)])
    assert df.count() == 2


@pytest.mark.parametrize(("text", "multi_line"), READER_CASES)
@pytest.mark.parametrize(
    "other", ["a,b\n1,2,3\n", "b,a\n1,2\n"], ids=["fields", "header"]
)
def test_extra_field_or_header_mismatch_raises(
    spark, tmp_path, csv_file, other, text, multi_line
):
    csv_file(f'a,b\n1,"{text}"\n', "one.csv")
    csv_file(other, "two.csv")
    with pytest.raises(Exception, match="Malformed CSV|FAILED_READ_FILE"):
        read_csv_text(spark, str(tmp_path), multi_line=multi_line).collect()


@pytest.mark.parametrize("dataset", LANDING_SCHEMAS)
def test_ingested_records_match_brute_force(spark, shop_dir, dataset):
    columns = [
        (field.name, field.dataType.simpleString()) for field in TABLE_SCHEMAS[dataset]
    ]
    expected = [
        (
            file_id,
            *(
                brute_force.convert_field(record.get(name), dtype)
                for name, dtype in columns
            ),
        )
        for file_id, file_dataset, _, records, _ in parse_landed_files(shop_dir)
        for record in records
        if file_dataset == dataset
    ]
    actual_df = getattr(storage, f"csv_ingest_{dataset}")(spark, shop_dir)
    assert actual_df.dtypes == [("file_id", "bigint"), *columns]
    assert_rows_equal(actual_df, expected)


def test_records_with_too_many_fields_are_rejected(spark, odd_dir):
    expected = [
        (dataset, file_id, record_number)
        for file_id, dataset, _, _, rejected_record_numbers in parse_landed_files(
            odd_dir
        )
        for record_number in rejected_record_numbers
    ]
    assert expected
    assert_rows_equal(
        storage.csv_rejected_records(spark, odd_dir).drop("record"), expected
    )


def test_schema_violations_match_brute_force(spark, shop_dir):
    expected = []
    for file_id, dataset, header, records, _ in parse_landed_files(shop_dir):
        for field in LANDING_SCHEMAS.get(dataset, []):
            name, dtype = field.name, field.dataType.simpleString()
            invalid_count = sum(
                brute_force.convert_field(r[name], dtype) is None
                for r in records
                if name in r
            )
            if name not in header:
                expected.append((file_id, name, "missing_column", dtype, None))
            elif invalid_count:
                expected.append((file_id, name, "wrong_type", dtype, invalid_count))
    assert_rows_equal(storage.csv_schema_violations(spark, shop_dir), expected)


def test_schema_drift_matches_brute_force(spark, shop_dir):
    file_ids_by_column_type = defaultdict(list)
    for file_id, dataset, header, records, _ in parse_landed_files(shop_dir):
        for name in set(header):
            dtype = brute_force.infer_type(
                [record[name] for record in records if name in record]
            )
            file_ids_by_column_type[dataset, name, dtype].append(file_id)
    expected = [
        (*key, len(ids), min(ids)) for key, ids in file_ids_by_column_type.items()
    ]
    assert_rows_equal(storage.csv_schema_drift(spark, shop_dir), expected)


def test_multi_chunk_file_ingestion_preserves_all_records(spark, tmp_path):
    long_name = 'a ""b"",\n' * 20_000
    lines = [
        "name,customer_id",
        *(f"n{n},{n}" for n in range(2000)),
        "a,1,2",
        f'"{long_name}",-1',
    ]
    (tmp_path / "drops" / "store_7").mkdir(parents=True)
    (tmp_path / "drops" / "store_7" / "customers.csv").write_text("\n".join(lines))
    files = read_drop_folder(spark, str(tmp_path / "drops"))
    result = ingest_csv_files(files, "customers", str(tmp_path / "out"))
    assert_rows_equal(
        result.accepted.select("customer_id", "name"),
        [(-1, long_name.replace('""', '"')), *((n, f"n{n}") for n in range(2000))],
    )
    assert_rows_equal(result.rejected.drop("file_id"), [(2001, "a,1,2")])
