"""Every column of the corpus jobs against plain Python over whole tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import groupby
from zlib import crc32

import pytest

from meshspark.llm import jobs
from tests.conftest import data_dir

BLANK = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
UPPER = {c: c + 32 for c in range(65, 91)}


def sha(text, kind="sha256"):
    return hashlib.new(kind, text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


def table(spark, root, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").select(*columns).collect()]


@pytest.fixture(scope="module")
def texts(spark, root):
    return {i: text or "" for i, text in table(spark, root, "documents", "doc_id", "text")}


def check(frame, want, columns):
    """The frame has one row per key, with these columns equal to the wanted ones."""
    rows = [tuple(r[c] for c in columns) for r in frame.collect()]
    assert len(rows) == len(want)
    wrong = [(row, want[row[0]]) for row in rows if row[1:] != want[row[0]]]
    assert not wrong, f"{len(wrong)} rows differ, as in {wrong[0]}"


def test_near_duplicates(spark, root, texts):
    sets, holders = {}, defaultdict(list)
    for i, text in texts.items():
        words = re.findall(WORD, text.translate(UPPER))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
        for shingle in sets[i]:
            holders[shingle].append(i)
    group = {i: i for i in texts}

    def root_of(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, own in sets.items():
        for j, common in Counter(j for shingle in own for j in holders[shingle] if j < i).items():
            if 100 * common >= 85 * (len(own) + len(sets[j]) - common):
                a, b = sorted((root_of(i), root_of(j)))
                group[b] = a
    check(jobs.near_duplicates(spark, root), {i: (len(sets[i]), root_of(i), root_of(i) == i) for i in texts},
          ["doc_id", "n_shingles", "component_id", "kept"])


def test_exact_duplicates(spark, root, texts):
    plain = {i: re.sub(BLANK, " ", text) for i, text in texts.items()}
    first, size = {}, Counter(plain.values())
    for i in sorted(plain):
        first.setdefault(plain[i], i)
    check(jobs.exact_duplicates(spark, root),
          {i: (first[t], size[t], first[t] == i, sha(t)) for i, t in plain.items()},
          ["doc_id", "keep_id", "group_size", "kept", "text_sha256"])


def test_archived_pages(spark, root):
    pages = {i: (html or "").encode() for i, html in table(spark, root, "pages", "page_id", "html")}
    last = {}
    for i in sorted(pages):
        last[pages[i]] = i
    want = {}
    for i, payload in pages.items():
        again = len(payload) >= 1000 and last[payload] != i
        want[i] = (len(payload), sha(payload, "sha1"), "revisit" if again else "response", last[payload] if again else None)
    check(jobs.archived_pages(spark, root), want,
          ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def test_document_secrets(spark, root, texts):
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = {}
    for i, text in texts.items():
        spans = [(*m.span(), 0) for m in assign.finditer(text) if len(m[1]) >= 6]
        spans += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        spans.sort(key=lambda s: (s[0], s[2]))
        kinds = Counter(s[2] for s in spans)
        listed = ",".join(f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, b, kind in spans)
        want[i] = (kinds[0], kinds[1], kinds[2], sha(listed))
    found = jobs.document_secrets(spark, root)
    check(found, want, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"])
    for row in found.collect():
        base = [s for s in row["spans"].split(",") if s and not s.startswith("mixed:")]
        assert sha(",".join(base)) == row["base_sha256"]


def test_page_verdicts(spark, root):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}
    found = {r["page_id"]: r for r in jobs.page_verdicts(spark, root).collect()}
    urls = dict(table(spark, root, "pages", "page_id", "url"))
    assert found.keys() == urls.keys()
    for i, url in urls.items():
        _, scheme, rest = (url or "").partition("://")
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = host.translate(UPPER)
        fitting = [r for r in rules for h, _, p in [r.partition("/")]
                   if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        rule = max(fitting, key=len, default=None)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] in ([rules[rule]] if rule else ["allow", "block"])


def test_benchmark_hits(spark, root, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))

    windows = defaultdict(set)
    for item, text in table(spark, root, "benchmark", "item_id", "text"):
        own = words(text)
        for k in range(max(len(own) - 9, 1) if own else 0):
            windows[tuple(own[k:k + 10])].add(item)
    lengths = {len(w) for w in windows}
    want = {}
    for i, text in texts.items():
        own, hit, items = words(text), set(), set()
        for length in lengths:
            for k in range(len(own) - length + 1):
                held = windows.get(tuple(own[k:k + length]))
                if held:
                    hit.update(range(k, k + length))
                    items |= held
        want[i] = (len(own), len(hit), len(items), sha(",".join(sorted(map(str, items)))), bool(hit))
    check(jobs.benchmark_hits(spark, root), want,
          ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def test_passages_removed(spark, root, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 99):
            passage = hash(data[k:k + 100])
            if passage in seen:
                covered[k:k + 100] = b"\1" * 100
            seen.add(passage)
        kept = bytes(b for b, gone in zip(data, covered) if not gone)
        want[i] = (len(data), sum(covered), sum(gone for gone, _ in groupby(covered)), sha(kept))
    check(jobs.passages_removed(spark, root), want, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def test_text_fluency(spark, root, texts):
    tokens = {i: [*re.findall(WORD, text.translate(UPPER)), None] for i, text in texts.items()}
    held_out = {i: crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(t for i, own in tokens.items() if not held_out[i] for t in own)
    total = sum(counts.values())
    want = {i: (held_out[i], len(own), sum(counts[t] > 0 for t in own), total) for i, own in tokens.items()}
    found = jobs.text_fluency(spark, root)
    check(found, want, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens"])
    better = 0
    for row in found.collect():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[row["doc_id"]])
        assert row["base_score"] == pytest.approx(base, rel=1e-9) and row["score"] < 0
        better += row["score"] > base
    assert better > 0.9 * len(texts)


def test_document_languages(spark, root, texts):
    found = {r["doc_id"]: r for r in jobs.document_languages(spark, root).collect()}
    known = dict(table(spark, root, "documents", "doc_id", "lang"))
    assert found.keys() == texts.keys()
    right = judged = 0
    for i, row in found.items():
        assert row["held_out"] == (crc32(str(i).encode()) % 4 == 2) and 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[i]))
        if row["held_out"] and known[i] and row["lang_pred"] != "und":
            judged += 1
            right += row["lang_pred"] == known[i]
    assert right >= 0.9 * judged > 0
