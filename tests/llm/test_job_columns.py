"""Test every output column of the end-to-end jobs against pure Python, on generated and edge-case tables."""

import base64
import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
import tiktoken

from signalframe.llm import byte_bpe, exact_dedup, mixing, quality_rules, sharding, warc
from tests.llm.corpus import words
from tests.support import rows


@pytest.fixture(params=["small", "odd_corpus"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def docs(folder) -> list[tuple]:
    raw_rows = rows(
        pq.read_table(f"{folder}/documents.parquet"), "doc_id", "text", "source"
    )
    return [(doc_id, text or "", source) for doc_id, text, source in raw_rows]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies(result_of, folder, docs):
    contents = {doc_id: "".join(words(text)) for doc_id, text, _ in docs}
    expected = []
    for doc_id, content in contents.items():
        group = [
            (-len(text), other_id)
            for other_id, text, _ in docs
            if contents[other_id] == content
        ]
        expected.append(
            (
                doc_id,
                min(group)[1],
                len(group),
                min(group)[1] == doc_id,
                sha256(content),
            )
        )
    result = result_of(exact_dedup.exact_copies, folder)
    assert (
        rows(result, "doc_id", "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )


def test_token_round_trip(result_of, folder, docs, rank_file):
    ranks = byte_bpe.read_ranks(rank_file)
    reference = tiktoken.Encoding(
        "plain",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    encoded = [
        (doc_id, text, reference.encode_ordinary(text)) for doc_id, text, _ in docs
    ]
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert rows(result_of(byte_bpe.token_round_trip, folder)) == expected


def test_archive_round_trip(result_of, folder):
    first_id_by_payload, expected = {}, []
    for page_id, html in rows(
        pq.read_table(f"{folder}/pages.parquet"), "page_id", "html"
    ):
        payload = (html or "").encode()
        record = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record,
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert rows(result_of(warc.archive_round_trip, folder)) == expected


def test_stratified_shards(result_of, folder, docs):
    result = result_of(sharding.stratified_shards, folder)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text, _ in docs
    ]
    assert (
        rows(result, "doc_id", "size", "text_crc32", "law", "grown_shard") == expected
    )
    assert rows(result, "shard", "slot") == sorted(
        (position % 24, position // 24) for position in range(len(docs))
    )
    source_shard_counts = Counter(rows(result, "source", "shard"))
    for source, n_docs in Counter(source for *_, source in docs).items():
        assert all(
            abs(source_shard_counts[source, shard] - n_docs / 24) < 2
            for shard in range(24)
        )


def reference_quality_result(text: str) -> tuple:
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_chars, n_symbols, n_dup_lines = (
        len("".join(tokens)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    base_failed = len(tokens) < 10 or 5 * n_repeated > len(tokens)
    others_failed = (
        2 * n_dup_lines > len(lines)
        or 4 * n_symbols > len(tokens)
        or 5 * len(regex.findall(r"\p{Lu}", text)) > 2 * n_chars
        or 2 * len(regex.findall(r"[^\p{L}\p{M}]", "".join(tokens))) > n_chars
        or not 2 * len(tokens) <= n_chars <= 20 * len(tokens)
    )
    return (
        len(tokens),
        n_chars,
        n_symbols,
        n_dup_lines,
        n_repeated,
        base_failed,
        not (base_failed or others_failed),
    )


def test_rule_verdicts(result_of, folder, docs):
    expected = [(doc_id, *reference_quality_result(text)) for doc_id, text, _ in docs]
    assert rows(result_of(quality_rules.rule_verdicts, folder)) == expected


def test_source_mix(result_of, folder, docs):
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(words(text))
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    targets, capped = {}, {}
    while not targets or any(targets[source] > 3 * sizes[source] for source in sizes):
        capped |= {
            source: 3 * sizes[source]
            for source in targets
            if targets[source] > 3 * sizes[source]
        }
        budget_per_weight = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped.keys()
        )
        targets = {
            source: capped.get(source, budget_per_weight * weights[source])
            for source in sizes
        }

    actual = rows(
        result_of(mixing.source_mix, folder),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    )
    assert [row[:3] for row in actual] == [
        (doc_id, len(words(text)), sizes[source]) for doc_id, text, source in docs
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [targets[source] for *_, source in docs]
    )
    assert all(
        sampled_size in (0, size, 2 * size, 3 * size)
        for _, size, *_, sampled_size in actual
    )
    for source, target in targets.items():
        source_rows = [row for row, doc in zip(actual, docs) if doc[2] == source]
        assert (
            abs(sum(row[4] for row in source_rows) - target)
            <= max(row[1] for row in source_rows) / 2 + 1e-6
        )
