"""The manifest, repeated text and tokenizer links against plain Python versions, on small made-up texts."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lifecycle_analytics.llm import alignment, manifest, repeats, secret_scan, token_counts

SCHEMA = "doc_id long, text string, source string, leaf string, bucket int, id string"


def made_up(seed: int, count: int = 150) -> list[tuple]:
    """Texts that share passages, with runs of one character, null, empty and odd ones."""
    pick = random.Random(seed)
    words = ["alpha", "Beta,", "γάμμα", "don't", "x", "42", "end.", "\t", " ", "　", "😀", "<s>", "a\x1cb"]
    passages = [" ".join(pick.choices(words[:7], k=40)) for _ in range(6)]
    texts = [None, "", " ", "ab" * 300, "=" * 500, "x" * 99, "x" * 100, "▁a", "<|endoftext|>", "end  "]
    for _ in range(count):
        parts = [" ".join(pick.choices(words, k=pick.randrange(30))), pick.choice(passages)[pick.randrange(60):]]
        texts.append(" ".join(parts * pick.choice([1, 1, 2])))
    return [(i * 3 % 1009, text, pick.choice([None, "", "a", "é"]), "clash", None, None) for i, text in enumerate(texts)]


def digest(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def fold(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    """The root over all nodes, and for each the nodes left and right of its way up."""
    ways, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, k in zip(ways, own):
            first = k - k % 16
            way.append((nodes[first:k], nodes[k + 1:first + 16]))
        nodes, own = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], [k // 16 for k in own]
    return nodes[0], ways


@pytest.mark.parametrize("block_levels", [1, 3])
def test_manifest_equals_a_plain_tree(spark, block_levels):
    rows = made_up(1, 700)
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = {i for i, text, *_ in rows if i % 7 == 0 and text}
    received = F.when(F.col("doc_id") % 7 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    got = {r.doc_id: r for r in manifest.verify_rows(docs, ["doc_id", "text"], {"text": received},
                                                     block_levels=block_levels).collect()}

    def leaf(*values):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    sources = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted(r for r in rows if r[2] == s) for s in sources]
    trees = [fold([leaf(r[0], r[1]) for r in group]) for group in members]
    root, outer = fold([tree[0] for tree in trees])
    assert len(got) == len(rows)
    for group, (subroot, ways), above in zip(members, trees, outer):
        for row, way in zip(group, ways):
            found = got[row[0]]
            proof = digest(*("".join(left + right) for left, right in way + above))
            assert (found.leaf, found.subroot, found.root, found.proof_sha256) == (leaf(row[0], row[1]), subroot, root, proof)
            assert found.verified == (found.folded_root == root) == (row[0] not in changed)


def test_versions_share_untouched_nodes():
    tree = manifest.Version.of([digest(str(i)) for i in range(300)], 3)
    changed = tree.with_leaf(17, "x").with_leaf(290, "y")
    assert changed.levels is tree.levels and len(changed.copied) == 7
    leaves = [*tree.levels[0]]
    leaves[17], leaves[290] = "x", "y"
    assert changed.root == manifest.Version.of(leaves, 3).root != tree.root


def plain_repeats(rows: list[tuple], length: int) -> dict:
    seen, found = set(), {}
    for i, text in sorted((r[0], (r[1] or "").encode()) for r in rows):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if text[k:k + length] in seen:
                gone[k:k + length] = True
            seen.add(text[k:k + length])
        edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])))).tolist()
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        found[i] = (len(text), int(gone.sum()), len(edges) // 2, sha256(kept).hexdigest(), edges)
    return found


@pytest.mark.parametrize("length", [24, 100])
def test_repeated_text_equals_a_search_of_all_strings(spark, length, monkeypatch):
    rows = made_up(2)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = repeats.repeated_spans(docs, length).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == plain_repeats(rows, length)


def test_rows_that_repeat_an_id(spark):
    text = "0123456789" * 30
    rows = [(5, text), (5, text), (5, "other"), (None, text[:150])]
    got = repeats.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got) == [(0, 150, 140), (5, 5, 0), (5, 300, 300), (5, 300, 300)]


def plain_links(rows: list[tuple]) -> dict:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    vocabularies = alignment._vocabulary_a(a), alignment._vocabulary_b(b)
    found, often = {}, Counter()
    for i, text, *_ in rows:
        tokens = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        joined = [b"".join(v[t] for t in x) for v, x in zip(vocabularies, tokens)]
        if not text or joined != [(" " + text).encode()] * 2:
            found[i] = None
            continue
        ends = [np.cumsum([len(v[t]) for t in x]).tolist() for v, x in zip(vocabularies, tokens)]
        border = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[t for t, e in zip(x, end) if low < e <= high] for x, end in zip(tokens, ends)]
                  for low, high in zip([0, *border], border)]
        links = [(x, y) for one, two in groups for x in one for y in two]
        often.update(set(links))
        found[i] = [len(tokens[0]), len(tokens[1]), groups, links]
    best = {x: max(n for (y, _), n in often.items() if x == y) for x, _ in often}
    return {i: (0, 0, 0, 0, 0, 0, "") if f is None else (
        f[0], f[1], len(f[2]), len(f[3]), sum(often[link] == best[link[0]] for link in f[3]), sum(often[link] for link in f[3]),
        digest(";".join("|".join(",".join(map(str, x)) for x in g) for g in f[2]))) for i, f in found.items()}


@pytest.mark.parametrize("table_pairs", [10, 10_000])
def test_tokenizer_links_equal_whole_texts_encoded_at_once(spark, table_pairs):
    rows = made_up(3)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    got = alignment.tokenizer_links(docs, table_pairs=table_pairs).collect() if table_pairs > 10 else \
        alignment.tokenizer_links(docs.where("doc_id < 60"), table_pairs=table_pairs).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == plain_links([r for r in rows if table_pairs > 10 or r[0] < 60])


def test_perfect_hash_numbers_each_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 50_000).astype(np.uint64))
    found = alignment.PerfectHash.of(keys).numbers(keys)
    assert np.array_equal(np.sort(found), np.arange(len(keys)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.verify_rows(none, ["doc_id", "text"]).collect() == []
    assert repeats.repeated_spans(none).collect() == []
    assert alignment.tokenizer_links(none).collect() == []


def test_every_context_limit_is_answered(spark):
    lengths = {0: 2, 3: 5, 700: 1, 5000: 2}
    histogram = spark.createDataFrame(list(lengths.items()), "length long, documents long")
    got = {r.context_limit: r for r in token_counts.context_limits(histogram).collect()}
    assert set(got) == set(lengths) | set(token_counts.CONTEXT_LIMITS)
    for limit, row in got.items():
        assert row.documents == lengths.get(limit, 0)
        assert row.longer == sum(n for k, n in lengths.items() if k > limit)
        assert row.fitting_tokens == sum(k * n for k, n in lengths.items() if k <= limit)
        assert row.truncated_tokens == sum(min(k, limit) * n for k, n in lengths.items())


def test_a_key_around_a_known_form_goes_whole(spark):
    # Made up for the test: no real credential.
    text = "use sk-0123456789abcdefQ7xZ9pLm2vRt8WbN now"
    docs = spark.createDataFrame([(1, text, "mine", 7)], "doc_id int, text string, base_spans string, row int")
    assert [tuple(r) for r in secret_scan.redact_secrets(docs).collect()] == [(1, "use [secret] now", "mine", 7)]
