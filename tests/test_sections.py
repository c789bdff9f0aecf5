"""Tests for splitting prompts into sections. Prompts are synthetic."""

from pyspark.sql.functions import lit

from judgeworks.functions.sections import SectionMarkers
from judgeworks.functions.text import WHITESPACE, strip
from judgeworks.operators.records import prepare_records
from judgeworks.vocabulary import SECTION_COLUMNS
from tests.support.awkward import A, K, Q
from tests.support.warehouse import make_table_df

EMOJI = "\N{GRINNING FACE}"

# Each case is the message count and the first message's content, followed by the expected
# question, instruction, model input, context and previous answer.
CASES = [
    (1, f"p\n{Q}\nq\n{A} a\n{K} k", "q", "p", f"{Q}\nq\n{A} a\n{K} k", "k", "a"),
    (2, f"p\n{Q}\nq\n{A} a\n{K} k", None, "p", f"{Q}\nq\n{A} a\n{K} k", "k", "a"),
    (0, None, None, "", "", "", ""),
    (1, None, None, "", "", "", ""),
    (1, "hello", None, "", "", "", ""),
    (1, f"{Q}\nq\n{A} abc", "q", "", f"{Q}\nq\n{A} abc", "", "ab"),
    (1, f"{A} a{EMOJI}", None, "", "", "", "a"),
    (1, f"x{A}", None, "", "", "", ""),
    (1, f"{K} k\n{A} a", None, "", "", f"k\n{A} a", ""),
    (
        1,
        f"{Q}\r\nq\r\n{A} a\r\n{K} k",
        None,
        "",
        f"{Q}\r\nq\r\n{A} a\r\n{K} k",
        "k",
        "a",
    ),
    (1, f"{Q}\nx\ny\nAnswer me", "x\ny", "", f"{Q}\nx\ny\nAnswer me", "", ""),
    (1, f"{Q}\nAnswer", None, "", f"{Q}\nAnswer", "", ""),
    (1, f"{Q}\n\n{A} a{K}", "", "", f"{Q}\n\n{A} a{K}", "", "a"),
    (
        1,
        f"\t{EMOJI}\f{Q}\n\te \n{A}\ta\n{K}\tk\n",
        "e",
        EMOJI,
        f"{Q}\n\te \n{A}\ta\n{K}\tk",
        "k",
        "a",
    ),
]


def test_extracts_sections_from_edge_case_prompts(spark):
    rows = [
        {"record_id": i, "messages": [{"content": content}] * count}
        for i, (count, content, *_) in enumerate(CASES)
    ]
    prepared_df = prepare_records(
        make_table_df(spark, "question_records", rows)
    ).orderBy("record_id")
    actual = [tuple(row) for row in prepared_df.select(*SECTION_COLUMNS[:5]).collect()]
    assert actual == [case[2:] for case in CASES]


def test_supports_custom_markers_and_long_prompts(spark):
    notes = "note " * 100_000
    content = f"Go.\nFrage\xa7\nq\nAlt: a [notes] {notes}"
    records_df = make_table_df(
        spark, "question_records", [{"messages": [{"content": content}]}]
    )
    row = prepare_records(
        records_df, SectionMarkers("Frage\xa7", "\nAlt", "Alt:", "[notes]")
    ).first()
    assert (row.prompt, row.extracted_question, row.full_ft_answer) == ("Go.", "q", "a")
    assert row.poka_chunks == notes.strip()


def test_strip_trims_all_whitespace_but_keeps_zero_width_characters(spark):
    expected = "\N{ZERO WIDTH SPACE} a \N{ZERO WIDTH NO-BREAK SPACE}"
    assert len(WHITESPACE) == 29
    assert (
        spark.range(1).select(strip(lit(WHITESPACE + expected + WHITESPACE))).first()[0]
        == expected
    )
