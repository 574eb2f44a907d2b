"""Filter URLs by wildcard rules with one bit-parallel automaton.

All rules are packed into the bits of a few machine words, one bit for each
character of a rule (Shift-And). One step moves every rule forward by one
character; a step is taken for all URLs of a batch at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host and start of the path, verdict); holds for the host and its subdomains, and the longest rule wins.
SITE_RULES = (
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
    ("com/fr/", "allow"), ("com/de/", "block"),
)
#: Parts of host names, subdomains, file endings and path segments of pages without text worth reading.
BAD_HOSTS = "spam casino cheap- pills porn viagra tracker escort betting jackpot payday-loan replica-watch xxx-".split()
BAD_SUBDOMAINS = "ads adserver tracking doubleclick clicks banners".split()
BAD_ENDINGS = "exe zip apk msi dmg iso rar 7z gz torrent".split()
BAD_SEGMENTS = "login signin signup logout register cart checkout wp-admin wp-login.php cgi-bin unsubscribe".split()
#: Blocked where no site rule fits. ``*`` stays within the host or a path segment, ``**`` crosses slashes.
BLOCKED = (
    *(f"*{part}*/**" for part in BAD_HOSTS), *(rule for name in BAD_SUBDOMAINS for rule in (f"{name}.*/**", f"*.{name}.*/**")),
    *(f"**.{ending}" for ending in BAD_ENDINGS), *(rule for part in BAD_SEGMENTS for rule in (f"**/{part}", f"**/{part}/**")),
)


@dataclass(frozen=True)
class WildcardAutomaton:
    """Masks by input byte: ``take`` for rule characters, ``stay`` for wildcards."""

    take: np.ndarray
    stay: np.ndarray
    start: np.ndarray
    final: tuple[int, ...]

    @classmethod
    def of(cls, patterns: Sequence[str]) -> WildcardAutomaton:
        """Each pattern has a bit for its start and one for each of its bytes other than wildcards."""
        literals = [p.replace("*", "").encode() for p in patterns]
        words = sum(len(x) + 1 for x in literals) // 64 + 1
        take, stay = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
        start, final, bit = np.zeros(words, np.uint64), [], 0
        for pattern in patterns:
            start[bit // 64] |= np.uint64(1 << bit % 64)
            for part in re.findall(r"\*+|[^*]+", pattern):
                if part[0] == "*":
                    here = np.uint64(1 << bit % 64)
                    stay[:, bit // 64] |= here
                    if part == "*":
                        stay[ord("/"), bit // 64] &= ~here
                    continue
                for byte in part.encode():
                    bit += 1
                    take[byte, bit // 64] |= np.uint64(1 << bit % 64)
            final.append(bit)
            bit += 1
        return cls(take, stay, start, tuple(final))

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """Whether each text (row) fits each pattern (column) as a whole."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        at, left = (np.cumsum(sizes) - sizes)[order], sizes[order]
        state = np.tile(self.start, (len(texts), 1))
        active = len(texts)
        for step in range(int(left[0]) if len(left) else 0):
            while left[active - 1] <= step:
                active -= 1
            byte, now = data[at[:active] + step], state[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (moved & self.take[byte]) | (now & self.stay[byte])
        out = np.zeros((len(texts), len(self.final)), bool)
        for column, bit in enumerate(self.final):
            out[order, column] = (state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)).astype(bool)
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty for NULL and where there is no ``://``."""
    known = F.coalesce(url, F.lit(""))
    at = F.instr(known, "://")
    rest = F.when(at > 0, F.substr(known, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def canonical(host: str, path: str) -> str:
    """One spelling for all URLs of a page: no user, port or final dot in the host, a decoded lower-case path without dot segments."""
    host = re.sub(r":\d*$", "", host.rpartition("@")[2]).rstrip(".")
    path = unquote(path).lower() if "%" in path else path.lower()
    if "//" in path or "/." in path:
        kept = []
        for part in path.split("/"):
            if part == "..":
                del kept[-1:]
            elif part not in ("", "."):
                kept.append(part)
        path = "/".join(["", *kept, *([""] if kept and path.endswith(("/", "/.", "/..")) else [])])
    return host + (path or "/")


def judge_urls(pages: DataFrame, site_rules: Sequence[tuple[str, str]] = SITE_RULES,
               blocked: Sequence[str] = BLOCKED) -> DataFrame:
    """host, path, rule and verdict ("allow" or "block") for each row of ``pages`` (page_id, url).

    ``rule`` is the longest site rule that fits, or NULL; then the wildcard
    rules decide, and a URL without a host is blocked. Site rules read the path
    as it stands; wildcard rules read the canonical URL (see ``canonical``).
    Repeated rows are judged alike; other columns are ignored.
    """
    site_rules, blocked = tuple(site_rules), tuple(blocked)
    sites = [p for rule, _ in site_rules for p in (f"{rule}**", f"*.{rule}**")]
    longest = sorted(range(len(site_rules)), key=lambda i: len(site_rules[i][0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        site_automaton, blocked_automaton = WildcardAutomaton.of(sites), WildcardAutomaton.of(blocked)
        for whole in batches:
            for first in range(0, whole.num_rows, 2000):
                batch = whole.slice(first, 2000)
                hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
                fits = site_automaton.match([(h + p).encode() for h, p in zip(hosts, paths, strict=True)])
                bad = blocked_automaton.match([canonical(h, p).encode() for h, p in zip(hosts, paths, strict=True)]).any(axis=1)
                rule = np.full(batch.num_rows, -1)
                for i in longest:
                    rule[fits[:, 2 * i] | fits[:, 2 * i + 1]] = i
                bad |= np.array([h == "" for h in hosts])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([site_rules[i][0] if i >= 0 else None for i in rule], pa.string()),
                     pa.array([site_rules[i][1] if i >= 0 else "block" if b else "allow"
                               for i, b in zip(rule, bad, strict=True)], pa.string())],
                    names=["page_id", "host", "path", "rule", "verdict"])

    host, path = host_and_path(F.col("url"))
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
            .mapInArrow(run, "page_id bigint, host string, path string, rule string, verdict string"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
