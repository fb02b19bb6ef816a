"""Archives, conversations and vectors: round trips and brute-force checks on small made-up rows."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lifecycle_analytics.llm import chat, nearest, warc
from lifecycle_analytics.llm.template import TemplateError, compile_template, parse


def test_archives_round_trip(spark):
    pages = [(5, "http://a/ b\r\nX: y", "same"), (3, None, "same"), (9, "u", None), (7, "u", ""), (None, "u", "same"),
             (11, "é", "\r\n\r\n" * 50_000), (12, "u", "ünï")] + [(100 + i, "u", f"<p>page {i}</p>" * 40) for i in range(300)]
    found = warc.archive_catalogue(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                   tempfile.mkdtemp(prefix="warc-") + "/pages").collect()
    payload = {i: (html or "").encode() for i, _, html in pages}
    assert len(found) == len(pages)
    for r in found:
        original = min(i for i in payload if i is not None and payload[i] == payload[r.page_id])
        revisits = r.page_id is not None and r.page_id != original
        assert (r.payload_bytes, r.payload_digest) == (len(payload[r.page_id]), warc.digest(payload[r.page_id]))
        assert (r.record_type, r.refers_to) == (("revisit", original) if revisits else ("response", None))


def test_damaged_archives_are_reported():
    """Deliberately corrupted records and frames."""
    record = warc.format_record(1, "u", b"payload", None, "1970-01-01T00:00:00Z")
    assert warc.parse_record(record)[1] == b"payload"
    for broken in (record.replace(b"payload", b"Payload"), record[:-1], record.replace(b"WARC/1.1", b"WARC/x"),
                   record.replace(b"WARC-Date", b"X-Date"), b"", record.replace(b"WARC-Type:", b":")):
        with pytest.raises(ValueError):
            warc.parse_record(broken)
    frames = [frame for _, frame in warc.compress_records(iter([record] * 30), 1 << 20)]
    assert list(warc.read_frames(b"".join(frames))) == [record] * 30
    with pytest.raises(ValueError):
        list(warc.read_frames(b"".join(frames)[:-3]))


def test_an_unreadable_archive_is_a_row(spark):
    folder = tempfile.mkdtemp(prefix="warc-")
    with open(f"{folder}/broken.warc.zst", "wb") as file:
        file.write(b"no archive at all")
    assert "damaged archive" in warc.read_archives(spark, folder).first().error


def test_template_language():
    render = lambda source, **data: list(compile_template(source, {"up": str.upper})(data))
    assert render("a{{ 'b' + 'c' | up }}d") == [("abCd", False)]
    assert parse("{% if 'a' == 'a' %}x{% else %}{{ y }}{% endif %}z", {}) == [("text", "xz")]
    assert "".join(t for t, _ in render("{% for x in xs %}{% if not x.n == 'b' %}{{ x.n }}{% endif %}{% endfor %}",
                                        xs=[{"n": "a"}, {"n": "b"}, {"n": "c"}])) == "ac"
    assert render("{% generation %}{{ x }}{% endgeneration %}.", x="y") == [("y", True), (".", False)]
    for wrong in ("{{ x() }}", "{% if x %}", "{% endfor %}", "{{ x | nothing }}", "{% import os %}", "{{ 'a' 'b' }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)
    with pytest.raises(TypeError):
        render("{{ x.__class__ }}", x="text")


def test_escaping_is_reversible():
    pick = random.Random(1)
    for _ in range(3000):
        text = "".join(pick.choices("<|\\n\nx>", k=pick.randrange(12)))
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
        line = chat.escape_line(text)
        assert chat.unescape_line(line) == text and "\n" not in line


def test_conversations_round_trip(spark):
    """Made-up turns, with control strings inside texts."""
    rows = [(1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nx"), (1, 0, "user", "a\n"), (2, None, None, None),
            (2, 0, "assistant", "one"), (2, 1, "assistant", "two"), (None, 0, "us\ner", "<\\|"), (3, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(turns)).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in got.items()} == {
        1: (2, len(rows[0][3])), 2: (3, 6), None: (1, 0), 3: (1, 0)}
    text = {}
    for r in chat.format_conversations(turns).orderBy("conv_id", "piece").collect():
        text[r.conv_id] = text.get(r.conv_id, "") + r.text
    assert list(chat.read_turns(iter(text[1]))) == [("user", "a\n"), ("assistant", rows[0][3])]
    assert list(chat.read_turns(iter([text[None]]))) == [("us\ner", "<\\|")]
    assert all(len(text[k]) == r.formatted_chars for k, r in got.items())


def test_hilbert_curve_visits_neighbours():
    cube = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = nearest.hilbert_index(cube, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cube[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_nearest_vectors(spark):
    """Recall against all distances; exact scores; ties to smaller ids; odd vectors take no part."""
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(20, 8)) * 4
    vectors = (centres[pick.integers(0, 20, 3000)] + pick.normal(size=(3000, 8))).round(3)
    vectors[1000:2000] = vectors[1000]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5100, [0.0] * 8), (5200, [float("nan")] * 8), (5300, [None] * 8), (5400, [1.0]), (5500, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest_vectors(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10].tolist()
        hits += len({i for i, _ in got[q]} & set(best))
        assert [s for _, s in got[q]] == pytest.approx([distance[i] for i, _ in got[q]])
        if 1000 <= q < 2000:
            assert [i for i, _ in got[q]] == best
    assert set(got) == set(range(0, 3000, 100)) and hits >= 0.9 * 300


def test_records_of_empty_tables(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert nearest.nearest_vectors(vectors, F.lit(True)).count() == 0
    assert chat.read_conversations(chat.format_conversations(turns)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_catalogue(pages, tempfile.mkdtemp(prefix="warc-") + "/pages").count() == 0


def test_pipeline_keeps_the_columns_and_packs_what_is_left(spark, data_root):
    source = f"{data_root}/odd"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, source).persist()
        assert kept.schema == docs.schema and 0.7 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.run(spark, source)
    assert packed.select("doc_id").distinct().count() == docs.count()
