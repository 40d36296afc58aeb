"""Tests for whole-file and block-based CSV reads. All inputs are synthetic, including the malformed ones."""

import csv
import io
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import row_counts
from tests.made_up import HEADER, make_dataframe, write_files
from tests.settings import scoped_settings
from tidebook import schema
from tidebook.functions.csv_text import NULL_TOKENS
from tidebook.sources import archive, csv_files, folders, layouts


def loaded(spark, text, layout=layouts.COMMODITY_LAYOUT):
    files_df = make_dataframe(spark, "file string, content string", [("one.csv", text)])
    return [
        tuple(row)
        for row in csv_files.select_loadable_rows(
            csv_files.parse_files(files_df, layout)
        ).collect()
    ]


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("1,2,3", [("1", "2", "3")]),
        ("1,2\n1", [("1", "2", None), ("1", None, None)]),
        ("1,2,3,4\n1,2,3,\n1,2,3,,5\n1,2,3,,", []),
        (",,\n\n \t\n", [(None, None, None)]),
        (" 1 ,2 , NA\r\n", [(" 1 ", "2 ", " NA")]),
        (
            '"x,y","say ""hi""","two\r\n\nlines"',
            [("x,y", 'say "hi"', "two\r\n\nlines")],
        ),
        ('"","NA",""""', [(None, None, '"')]),
        ('""\n" "', [(None, None, None), (" ", None, None)]),
        ('5" fillet,2,3\n4,5,6', [('5" fillet', "2", "3"), ("4", "5", "6")]),
        (
            '1,"open,3\n4,5,6\n7,"8,9"',
            [("1", '"open', "3"), ("4", "5", "6"), ("7", "8,9", None)],
        ),
        ("1,2,3\r4,5,6", [("1", "2", "3"), ("4", "5", "6")]),
        ("a,b,c\n#1,\\N,\u2028é", [("a", "b", "c"), ("#1", "\\N", "\u2028é")]),
    ],
)
def test_records_are_split_padded_and_skipped(spark, body, expected):
    assert loaded(spark, f"a,b,c\n{body}") == expected


def test_ignores_bom_and_blank_lines_before_header(spark):
    assert loaded(spark, '\ufeff\n  \r\n"Group",name,code\n1,2,3') == [("3", "2", "1")]


def test_parses_quoted_and_unquoted_null_tokens_as_null(spark):
    body = "\n".join(f'{token},"{token}",{token} ' for token in NULL_TOKENS)
    assert loaded(spark, f"a,b,c\n{body}") == [
        (None, None, f"{token} ") for token in NULL_TOKENS
    ]


def test_long_field_is_not_truncated(spark):
    name = 'a "b",\n' * 50_000
    assert loaded(spark, 'a,b,c\n1,"' + name.replace('"', '""') + '",3') == [
        ("1", name, "3")
    ]


@pytest.mark.parametrize(
    ("header", "expected"),
    [
        ("ISSCAAP,Name_En,Item_Code", ("2", "1", "0")),
        ("CODE,Label,Kind", ("0", "1", "2")),
        ("Latin_NAME,Name_En,Group,code", ("3", "0", "2")),
        ("x,group,Group_Code_Name", ("2", "2", "2")),
    ],
)
def test_resolves_commodity_columns_by_header_keyword(spark, header, expected):
    column_indices = ",".join(map(str, range(header.count(",") + 1)))
    assert loaded(spark, f"{header}\n{column_indices}") == [expected]


def test_missing_country_columns_are_null(spark):
    text = "Name_En,Other,UN_Code,ISO2_Code,Name_En\nAldora,x,004,NA,Second"
    assert loaded(spark, text, layouts.COUNTRY_LAYOUT) == [
        ("004", "Aldora", None, None, None)
    ]


@pytest.mark.parametrize(
    ("header", "layout"),
    [
        (HEADER.removesuffix(",VALUE"), layouts.TRADE_LAYOUT),
        (f"{HEADER} ", layouts.TRADE_LAYOUT),
        ("a,b", layouts.COMMODITY_LAYOUT),
    ],
)
def test_rejects_file_missing_required_columns(spark, header, layout):
    assert loaded(spark, f"{header}\n1,2", layout) == []


def make_random_csv(seed: int, num_records: int) -> str:
    rng, buffer = random.Random(seed), io.StringIO()
    writer = csv.writer(buffer, lineterminator=("\n", "\r\n")[seed % 2])
    writer.writerows([("a", "b", "c"), ("1", "2", "3")])
    tokens = ["x", "é", "NA", " ", ",", '"', "\n", "\n\n", "plain words", "long\n" * 60]
    for _ in range(num_records):
        fields = [
            "".join(rng.choices(tokens, [9] * 9 + [1], k=rng.randrange(4)))
            for _ in range(4)
        ]
        writer.writerow(fields[: rng.choice([0, 2, 3, 3, 3, 4])])
    return "\ufeff" * (seed % 2) + buffer.getvalue()


@pytest.mark.parametrize(
    "whole_file_bytes",
    [csv_files.MAX_WHOLE_FILE_BYTES, 2000],
    ids=["whole", "in_blocks"],
)
def test_parsing_matches_pandas_on_random_files(spark, tmp_path, whole_file_bytes):
    contents = {
        f"part {seed}+.csv": make_random_csv(seed, num_records)
        for seed, num_records in enumerate([5, 200, 200])
    }
    expected = Counter()
    for text in contents.values():
        pdf = pd.read_csv(io.BytesIO(text.encode()), dtype=str, on_bad_lines="skip")
        expected.update(
            pdf.astype(object)
            .where(pdf.notna(), None)
            .itertuples(index=False, name=None)
        )

    with scoped_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "257",
            "spark.sql.files.maxPartitionNum": "6",
        },
    ):
        records_df = csv_files.read_records(
            spark,
            write_files(tmp_path, contents),
            layouts.COMMODITY_LAYOUT,
            whole_file_bytes,
        )
        actual = records_df.select(
            "file", "is_header", F.when(csv_files.is_loadable(), F.col("row"))
        ).collect()
    assert Counter(tuple(row) for _, _, row in actual if row) == expected
    assert sorted(file for file, is_header, _ in actual if is_header) == sorted(
        contents
    )


def test_whole_file_block_and_archive_reads_match(spark, tmp_path):
    rng = random.Random(7)
    valid_lines = "1,2,3\n" * 100
    tokens = ['"', '"', '""', ",", ",", ',"', '",', "x", " ", "\n", "\n", "\r\n", "\r"]
    contents = {
        "never closed.csv": f'a,b,c\n1,"2,3\n{valid_lines}',
        "closed wrongly.csv": f'a,b,c\n1,"2,3\n{valid_lines}4,"five\nlines",6\n{valid_lines}',
        "cr.csv": f"a,b,c\n{valid_lines}".replace("\n", "\r"),
        "cr in quotes.csv": f'a,b,c\n{valid_lines}1,"two\nlines",3\n'.replace(
            "\n", "\r"
        ),
        "blank start.csv": " \n" * 400 + f"a,b,c\n{valid_lines}a,b,c",
        **{
            f"noise {i}.csv": "a,b,c\n" + "".join(rng.choices(tokens, k=400))
            for i in range(12)
        },
    }
    archived_df = csv_files.parse_files(
        make_dataframe(spark, "file string, content string", contents.items()),
        layouts.COMMODITY_LAYOUT,
    )
    folder = write_files(tmp_path, contents)
    with scoped_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "101",
            "spark.sql.files.maxPartitionNum": "6",
        },
    ):
        whole_file_df, block_df = (
            csv_files.read_records(spark, folder, layouts.COMMODITY_LAYOUT, size)
            for size in (10**6, 1)
        )
        assert (
            row_counts(block_df) == row_counts(whole_file_df) == row_counts(archived_df)
        )
    rows_per_file = row_counts(
        whole_file_df.where(csv_files.is_loadable()).select("file")
    )
    assert [rows_per_file[name,] for name in list(contents)[:5]] == [
        101,
        202,
        100,
        101,
        101,
    ]


def test_unclosed_quote_in_large_file_affects_only_one_line(spark, tmp_path):
    line = f"1,{'x' * 200},3\n"
    text = "a,b,c\n" + line * 10 + '1,"2,3\n' + line * 170_000
    assert len(text) > csv_files.MAX_WHOLE_FILE_BYTES
    records_df = csv_files.read_records(
        spark, write_files(tmp_path, {"big.csv": text}), layouts.COMMODITY_LAYOUT
    )
    name_counts_df = (
        csv_files.select_loadable_rows(records_df).groupBy("commodity_name_en").count()
    )
    assert dict(name_counts_df.collect()) == {"x" * 200: 170_010, '"2': 1}


def test_spark_csv_output_round_trips_except_null_tokens(spark, tmp_path):
    rows = [(" 1 ", 'say "hi",\r\nbye', None), ("NA", "é", "\\")]
    writer = make_dataframe(spark, "a string, b string, c string", rows).write.options(
        header=True, escape='"'
    )
    writer.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
        str(tmp_path / "out")
    )
    records_df = csv_files.read_records(
        spark, str(tmp_path / "out"), layouts.COMMODITY_LAYOUT
    )
    assert row_counts(csv_files.select_loadable_rows(records_df)) == {
        rows[0]: 1,
        (None, "é", "\\"): 1,
    }


def test_large_file_is_split_across_partitions(spark, tmp_path):
    folder = write_files(
        tmp_path, {"big.csv": "\n\nname,code,Group\n" + '"n,1",c,g\n' * 1000}
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        df = csv_files.select_loadable_rows(
            csv_files.read_records(spark, folder, layouts.COMMODITY_LAYOUT, 3000)
        )
        partition_counts = row_counts(df.withColumn("task", F.spark_partition_id()))
    assert {row[:3] for row in partition_counts} == {("c", "n,1", "g")}
    assert partition_counts.total() == 1000
    assert max(partition_counts.values()) < 400


def test_large_file_header_detection_avoids_sort(spark, tmp_path, capsys):
    def explain_and_materialize(df):
        df.explain()
        return folders.materialize(df)

    folder = write_files(tmp_path, {"big.csv": "\nname,code,Group\n" + "a,b,c\n" * 100})
    records_df = csv_files.read_records(
        spark, folder, layouts.COMMODITY_LAYOUT, 1, explain_and_materialize
    )
    plan = capsys.readouterr().out
    assert "FileScan text" in plan and "Sort" not in plan
    assert row_counts(csv_files.select_loadable_rows(records_df)) == {
        ("b", "a", "c"): 100
    }


def test_repeated_header_is_data_even_if_file_splits_change_between_scans(
    spark, tmp_path
):
    folder = write_files(
        tmp_path, {name: "a,b,c\r\n1,2,3\r\n" * 100 for name in ("one.csv", "two.csv")}
    )
    df = csv_files.select_loadable_rows(
        csv_files.read_records(spark, folder, layouts.COMMODITY_LAYOUT, 1)
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert row_counts(df) == {("1", "2", "3"): 200, ("a", "b", "c"): 198}


def test_large_file_supports_multiline_header(spark, tmp_path):
    folder = write_files(tmp_path, {"big.csv": 'Group,"English\nname",code\ng,n,c\n'})
    assert row_counts(
        csv_files.select_loadable_rows(
            csv_files.read_records(spark, folder, layouts.COMMODITY_LAYOUT, 1)
        )
    ) == {("c", "n", "g"): 1}


def test_large_blank_file_is_reported_as_rejected(spark, tmp_path):
    records_df = csv_files.read_records(
        spark,
        write_files(tmp_path, {"blank.csv": " \r\n" * 9}),
        layouts.COUNTRY_LAYOUT,
        1,
    )
    assert row_counts(
        records_df.select("file", "is_header", "accepted", "header_fields")
    ) == {("blank.csv", True, False, 0): 1}


def test_reads_only_requested_paths(spark, tmp_path):
    # The last file has a .gz extension but is not compressed, so opening it would fail.
    contents = {
        "it's [1]{*}.csv": "a,b,c\n1,2,3",
        "large 100%?.csv": "a,b,c" + "\n4,5,6" * 9,
        "broken.gz": "a,b,c",
    }
    paths = [
        folders.escape_glob(f"{write_files(tmp_path, contents)}/{name}")
        for name in list(contents)[:2]
    ]
    records_df = csv_files.read_records(
        spark, paths, layouts.COMMODITY_LAYOUT, whole_file_bytes=20
    )
    assert row_counts(csv_files.select_loadable_rows(records_df)) == {
        ("1", "2", "3"): 1,
        ("4", "5", "6"): 9,
    }


def test_unpack_preserves_content_and_uses_safe_file_names(spark, tmp_path):
    files = [
        (1, "../up.csv", "\ufeffa\r\nb"),
        (2, "../up.csv", ""),
        (3, "_hidden.gz", "é"),
    ]
    archive.unpack(
        make_dataframe(spark, schema.FILE_ARCHIVE, files), str(tmp_path / "a folder")
    )
    output_paths = sorted((tmp_path / "a folder").iterdir())
    assert [path.read_bytes().decode() for path in output_paths] == [
        content for _, _, content in files
    ]
