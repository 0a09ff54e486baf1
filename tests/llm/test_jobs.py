"""Whole-table jobs against plain restatements of what they return, on the given tables."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256

import pytest

from fleetlake.llm import jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def docs(spark, tables):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def same_rows(frame, columns: str, expected) -> None:
    got = Counter(tuple(r) for r in frame.select(*columns.split()).collect())
    expected = Counter(expected)
    assert not got - expected and not expected - got, (list((got - expected))[:3], list((expected - got))[:3])


def test_benchmark_passages(spark, tables, docs):
    items, windows = spark.read.parquet(f"{tables}/benchmark.parquet").collect(), {}
    for item in items:
        w = WORD.findall((item.text or "").translate(LOWER))
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(n, {}).setdefault(tuple(w[k : k + n]), set()).add(item.item_id)
    expected = []
    for doc, text in docs:
        w, hit, found = WORD.findall(text.translate(LOWER)), set(), set()
        for n, known in windows.items():
            for k in range(len(w) - n + 1):
                if ids := known.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= ids
        found = sorted(i for i in found if i is not None)
        expected.append((doc, len(w), len(hit), len(found), digest(",".join(map(str, found))), bool(hit)))
    same_rows(jobs.benchmark_passages(spark, tables), "doc_id n_words n_hit n_items items_sha256 contaminated", expected)


def test_secret_spans(spark, tables, docs):
    assign = re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    expected = []
    for doc, text in docs:
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        count = Counter(k for _, k, _ in spans)
        line = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        expected.append((doc, count[0], count[1], count[2], digest(line)))
    same_rows(jobs.secret_spans(spark, tables), "doc_id n_assign n_access n_hex base_sha256", expected)


def test_license_labels(spark, tables, docs):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    expected = []
    for doc, text in docs:
        w = WORD.findall(text.translate(LOWER))
        at = [(k, label) for p, label in phrases.items() for k in range(len(w)) if tuple(w[k : k + len(p)]) == p]
        starts = [k for k, _ in at]
        expected.append((doc, len(w), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))))
    found = jobs.license_labels(spark, tables)
    same_rows(found, "doc_id n_words n_base first_word last_word base_labels", expected)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found.collect())


def test_quality_signals(spark, tables, docs):
    expected = []
    for doc, text in docs:
        w = SPACED.findall(text)
        seen = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {i for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for i in range(k, k + 3)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        expected.append((doc, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    found = jobs.quality_verdicts(spark, tables)
    same_rows(found, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed", expected)
    assert found.where("kept is null or kept and base_failed").isEmpty()


def test_near_duplicate_groups(spark, tables, docs):
    sets = []
    for _, text in docs:
        w = SPACED.findall(text.translate(LOWER))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    holders, root = {}, list(range(len(docs)))

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, grams in enumerate(sets):
        shared = Counter(j for g in grams for j in holders.get(g, ()))
        for j, n in shared.items():
            if 100 * n >= 75 * (len(grams) + len(sets[j]) - n):
                root[find(i)] = find(j)
        for g in grams:
            holders.setdefault(g, []).append(i)
    lowest = {}
    for i, (doc, _) in enumerate(docs):
        if doc is not None:
            lowest[find(i)] = min(doc, lowest.get(find(i), doc))
    expected = [(doc, len(sets[i]), lowest.get(find(i))) for i, (doc, _) in enumerate(docs)]
    same_rows(jobs.near_duplicate_groups(spark, tables), "doc_id n_shingles component_id", expected)


def test_shards(spark, tables, docs):
    rows = jobs.shuffled_shards(spark, tables).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((d, len(t.encode()) + 16) for d, t in docs)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert 0 <= shard < 40 and slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 40) for r in rows)


def test_passages_of_fifty_words_that_documents_share(spark, tables, docs):
    runs = {}
    for k, (_, text) in enumerate(docs):
        w = WORD.findall(text.translate(LOWER))
        for i in range(len(w) - 49):
            runs.setdefault(hash(tuple(w[i : i + 50])), set()).add(k)
    linked = {docs[k][0] for found in runs.values() if len(found) > 1 for k in found}
    assert linked <= {r.doc_id for r in jobs.shared_passages(spark, tables).collect()}


def test_tokens(spark, tables, docs):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    library.no_truncation()
    ids = [library.encode(t, add_special_tokens=False).ids for _, t in docs]
    expected = [(d, len(x), digest(" ".join(map(str, x))), digest(library.decode(x, skip_special_tokens=False))) for (d, _), x in zip(docs, ids)]
    same_rows(jobs.token_round_trip(spark, tables), "doc_id n_tokens ids_sha256 decoded_sha256", expected)
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    library.no_truncation()
    sizes = [len(library.encode(t, add_special_tokens=False).ids) for _, t in docs]
    expected = [(d, len(t.encode()), n, n > 1024) for (d, t), n in zip(docs, sizes)]
    same_rows(jobs.document_token_counts(spark, tables), "doc_id n_bytes n_tokens over_limit", expected)


def test_languages_of_held_out_documents(spark, tables):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in jobs.document_languages(spark, tables).collect() if r.held_out and lang[r.doc_id] and r.lang_pred != "und"]
    assert sum(r.lang_pred == lang[r.doc_id] for r in rows) >= 0.95 * len(rows) > 0
