"""Test quality metrics against a reference implementation and verdicts against labels. The junk text is synthetic."""

import base64
import random
from collections import Counter

import pytest
import sentencepiece

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    edge_case_rows,
    prose,
    read_snapshot_rows,
    with_conflicting_columns,
    split_words,
)
from tidebook.llm import quality, queries
from tidebook.llm.fertility import TextProfiler, Vocabulary, default_vocabularies

SENTENCES = {
    "Latin": "The boats left the harbour before dawn, and by noon most of them had come back with a modest catch.",
    "Cyrillic": "Лодки вышли из гавани до рассвета, и к полудню большинство из них вернулось со скромным уловом.",
    "Greek": "Οι βάρκες έφυγαν από το λιμάνι πριν την αυγή και ως το μεσημέρι οι περισσότερες είχαν γυρίσει.",
    "Arabic": "غادرت القوارب الميناء قبل الفجر وبحلول الظهر كان معظمها قد عاد بصيد متواضع",
    "Devanagari": "नावें भोर से पहले बंदरगाह से निकल गईं और दोपहर तक उनमें से अधिकांश लौट आई थीं",
    "Hangul": "배들은 동이 트기 전에 항구를 떠났고 정오가 되자 대부분 적은 양의 고기를 싣고 돌아왔다",
}


def expected_counts(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def extract_counts(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def test_edge_case_counts_match_reference(spark):
    text_with_repeat = f"{prose(1, 5)} {prose(2, 40)} {prose(1, 5)}"
    texts = [
        text_with_repeat,
        text_with_repeat.replace(prose(2, 40), prose(2, 39)),
        "a " * 6,
        "a\n a\na\n \n \na\r",
        "#*$%&|<>@ " * 3,
    ]
    rows = [*enumerate(texts), (5, prose(3, 9)), (6, prose(3, 10)), *edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows)).withColumnsRenamed(
        {"source": "kept", "n_chars": "N_WORDS"}
    )
    actual = quality.evaluate_quality(quality.measure(docs)).collect()
    assert Counter((row.doc_id, *extract_counts(row)) for row in actual) == Counter(
        (doc_id, *expected_counts(text)) for doc_id, text in rows
    )
    assert all(row.kept is False for row in actual if row.base_failed)
    assert preserves_conflicting_columns(actual)


def test_keeps_prose_in_any_script_and_rejects_junk_as_out_of_band(spark):
    rng = random.Random(1)
    noisy_words = (
        word + chr(0x1D400 + index % 80)
        for index, word in enumerate(prose(1, 300).split())
    )
    junk = {
        " ".join(rng.randbytes(20).hex() for _ in range(50)): "chars_per_token",
        " ".join(noisy_words): "byte_fallback_share",
        " | ".join(prose(2, 300).split()): "token_entropy",
        " ".join(
            base64.b64encode(rng.randbytes(30)).decode() for _ in range(50)
        ): "chars_per_token",
        " ".join(map(str, range(50))): "chars_per_token",
    }
    rows = [(n, prose(n, 300), "made up") for n in range(30)] + [
        (99, text, "made up") for text in junk
    ] * 30
    rows += [(100, text, None) for text in SENTENCES.values()]
    actual = quality.evaluate_quality(quality.measure(documents(spark, rows))).collect()
    assert [row.text for row in actual if row.kept == (row.text in junk)] == []
    assert all(junk[row.text] in row.out_of_band for row in actual if row.text in junk)
    assert {row.script: row.text for row in actual if row.doc_id == 100} == SENTENCES


def test_snapshot_counts_match_reference_and_verdicts_agree_with_labels(spark, corpus):
    actual = {
        row.doc_id: row for row in queries.quality_verdicts(spark, corpus).collect()
    }
    texts = read_snapshot_rows(corpus, "documents", "doc_id", "text")
    assert {doc_id: extract_counts(row) for doc_id, row in actual.items()} == {
        doc_id: expected_counts(t) for doc_id, t in texts
    }
    labels = read_snapshot_rows(corpus, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, actual[doc_id].kept)
        for doc_id, label in labels
        if not actual[doc_id].base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]


def test_per_word_tokenisation_matches_full_text_tokenisation():
    vocabulary = default_vocabularies()[0]
    text = " ".join(SENTENCES.values()) + " 𓆟"
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
    tokens = model.encode(text)
    *_, n_tokens, chars_per_token, fallback_share, _ = next(
        TextProfiler([vocabulary])([text.encode()])
    )
    assert (n_tokens, chars_per_token) == (len(tokens), (len(text) + 1) / len(tokens))
    assert fallback_share == sum(map(model.is_byte, tokens)) / len(tokens) > 0


def test_rejects_unknown_vocabulary_format():
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.read("words.txt")


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.evaluate_quality(quality.measure(documents(spark, []))).collect() == []
    )
