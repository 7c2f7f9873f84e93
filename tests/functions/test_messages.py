"""Tests for parsing notes from JSON threads. All threads, valid or malformed, are synthetic."""

import json

import pytest

from reviewdesk.functions import messages
from tests.support import collect_rows


def evaluate(spark, column, threads):
    df = spark.createDataFrame([(thread,) for thread in threads], "messages string")
    return [value for (value,) in collect_rows(df, column)]


def test_notes_extracts_only_top_level_text_fields(spark):
    cases = [
        ({"text": " ПРИВЕТ\n😀 "}, " привет\n😀 "),
        ({"text": 42}, "42"),
        ({"text": -(10**39 + 7)}, "-1000000000000000000000000000000000000007"),
        ({"text": f'"text": {10**40},'}, f'"text": {10**40},'),
        ({"text": True}, "true"),
        ({"text": None}, None),
        ({"Text": "a"}, None),
        ({"quote": {"text": "a"}}, None),
        ([{"text": "a"}], None),
        ('{"text": "a"}', None),
        (5, None),
        (None, None),
    ]
    thread = json.dumps([element for element, _ in cases])
    assert evaluate(spark, messages.notes(), [thread]) == [[note for _, note in cases]]


def test_notes_is_null_unless_input_is_a_single_json_array(spark):
    valid = '[{"text": "a"}]'
    suffixes = [
        " x",
        valid,
        "]",
        "}]",
        ",1",
        ',"k":1',
        ',"reviewdesk: end of document"',
    ]
    malformed = ["", " ", valid[:-1], valid[:-3], "[1,]", "['a']", "[NaN]"]
    threads = [None, "null", '{"text": "a"}', *malformed] + [
        valid + suffix for suffix in suffixes
    ]
    assert evaluate(spark, messages.notes(), threads) == [None] * len(threads)
    assert evaluate(spark, messages.notes(), [f" \n{valid}\t", "[]"]) == [["a"], []]


@pytest.mark.parametrize(
    ("keyword", "hit", "miss"),
    [
        ("many", "GerMANY", "man y"),
        ("MANY", "m\\u0041ny", "m\\u0042ny"),
        ("100%", "100% sure", "1000 times"),
        ("task_", "task_2", "tasks"),
        ("a.c", "a.c", "abc"),
        ('"two"', 'said \\"two\\"', "said two"),
        ("много", "МНОГО задач", "мало"),
    ],
)
def test_keywords_match_literally_regardless_of_case_and_json_escaping(
    spark, keyword, hit, miss
):
    threads = [
        f'[{{"text": "{hit}"}}]',
        f'[{{"text": "{miss}", "other": "{hit}"}}]',
        None,
    ]
    assert evaluate(spark, messages.contains_keyword(keyword), threads) == [
        True,
        False,
        False,
    ]


def test_finds_keyword_at_end_of_long_thread(spark):
    thread = json.dumps(
        [{"text": "x" * 1000}] * 2000 + [{"text": "y" * 50_000 + "many"}]
    )
    assert evaluate(spark, messages.contains_keyword("many"), [thread]) == [True]
