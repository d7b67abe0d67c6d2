"""URL filtering with one bit-parallel wildcard automaton.

Glob rules (``*`` stands for any run of characters, also none) are laid side by
side in the bits of a few 64-bit words.  Reading one character of a URL moves
every rule forward at once: shift, mask with the character's positions, and keep
the positions that stand before a ``*``.  All URLs of a batch advance together.

The host is what follows the first ``://`` up
to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; the path goes on up to
``?`` or ``#``.  A null URL or one without ``://`` has neither.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _canonical(host: str, path: str) -> bytes:
    """Host and path, parted by a byte that no UTF-8 text holds."""
    return host.encode("utf-8", "surrogatepass") + b"\xff" + path.encode("utf-8", "surrogatepass")


@dataclass(frozen=True)
class SiteRule:
    """Judges a host, its subdomains, and all their paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> list[bytes]:
        return [_canonical(self.host, f"{self.path}*"), _canonical(f"*.{self.host}", f"{self.path}*")]


@dataclass(frozen=True)
class GlobRule:
    """Judges every URL whose host and path fit globs, where no site rule does."""

    verdict: str
    host: str = "*"
    path: str = "*"


#: Site rules of the crawl: the longest one that fits a URL decides.
SITE_RULES = (
    SiteRule("allow", "org"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)

#: What is blocked anywhere else: link farms, adult and gambling hosts, logins, binaries.
GLOB_RULES = (
    *(GlobRule("block", host=h) for h in ("*spam*", "*casino*", "*porn*", "*xxx*")),
    *(GlobRule("block", path=p) for p in ("*/login*", "*/cart/*", "*.exe", "*.zip", "*.jpg",
                                          "*.png", "*.gif", "*.mp4")),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Canonical host and path of a URL; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower()), path


class Automaton:
    """Shift-And over many globs, ``*`` included, for a batch of byte strings."""

    def __init__(self, globs: list[bytes]):
        parts = [glob.split(b"*") for glob in globs]
        # One bit for "nothing read yet" and one per byte of each glob.
        sizes = [1 + sum(map(len, p)) for p in parts]
        self.words = -(-sum(sizes) // 64) or 1
        take, stay = np.zeros((256, sum(sizes)), bool), np.zeros(sum(sizes), bool)
        start, self.final, at = np.zeros(sum(sizes), bool), [], 0
        for part in parts:
            start[at] = True
            for i, piece in enumerate(part):
                if i:
                    stay[at] = True
                for byte in piece:
                    at += 1
                    take[byte, at] = True
            self.final.append(at)
            at += 1
        self.take, self.stay, self.start = (self._pack(x) for x in (take, stay, start))

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        room = np.zeros((*bits.shape[:-1], self.words * 64), bool)
        room[..., :bits.shape[-1]] = bits
        return np.packbits(room, axis=-1, bitorder="little").view("<u8")

    def match(self, texts: list[bytes]) -> np.ndarray:
        """Which text (row) fits which glob (column)."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        sizes = np.array([len(texts[i]) for i in order])
        state = np.repeat(self.start[None], len(texts), axis=0)
        joined = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
        begin = np.concatenate([[0], np.cumsum(sizes)])[:-1].astype(np.int64)
        active = len(texts)
        for step in range(int(sizes.max(initial=0))):
            while active and sizes[active - 1] <= step:
                active -= 1
            now = state[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (moved & self.take[joined[begin[:active] + step]]) | (now & self.stay)
        final = np.array(self.final, dtype=np.int64)
        found = np.empty((len(texts), len(final)), bool)
        found[order] = (state[:, final // 64] >> (final % 64).astype(np.uint64)) & np.uint64(1)
        return found


def judge_urls(pages: DataFrame, url_col: str = "url", into: str = "judged",
               sites: tuple[SiteRule, ...] = SITE_RULES, globs: tuple[GlobRule, ...] = GLOB_RULES,
               otherwise: str = "allow") -> DataFrame:
    """``pages`` with a struct column ``into``: ``host, path, rule, verdict, fits``.

    ``rule`` names the longest site rule that fits (ties: the later in order of
    the rules), else it is null and the first fitting glob rule decides, else
    ``otherwise``.  ``fits`` lists the glob rules that fit.
    """
    patterns = [(g, rule) for rule in sites for g in rule.globs]
    site_count = len(patterns)
    lengths = np.array([len(rule.name) for _, rule in patterns] or [0])
    every = [g for g, _ in patterns] + [_canonical(rule.host, rule.path) for rule in globs]

    @F.arrow_udf("struct<rule: string, verdict: string, fits: array<string>>")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = Automaton(every)
        for hosts, paths in batches:
            texts = [_canonical(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
            rows = []
            for hit in automaton.match(texts):
                fits = [rule for rule, yes in zip(globs, hit[site_count:]) if yes]
                score = np.where(hit[:site_count], lengths[:site_count], 0)
                if score.any():
                    best = patterns[len(score) - 1 - int(score[::-1].argmax())][1]
                    name, verdict = best.name, best.verdict
                else:
                    name, verdict = None, fits[0].verdict if fits else otherwise
                rows.append({"rule": name, "verdict": verdict, "fits": [rule.host + rule.path for rule in fits]})
            yield pa.array(rows, pa.struct([("rule", pa.string()), ("verdict", pa.string()),
                                            ("fits", pa.list_(pa.string()))]))

    host, path = host_and_path(F.col(url_col))
    found = judge.asNondeterministic()(host, path)
    return pages.withColumn(into, F.struct(host.alias("host"), path.alias("path"), found.alias("found"))) \
        .withColumn(into, F.struct(f"{into}.host", f"{into}.path", f"{into}.found.rule",
                                   f"{into}.found.verdict", f"{into}.found.fits"))
