"""Secrets in documents: known formats and a battery of randomness tests.

Known formats are found by patterns.  Any other long token is read in the
narrowest encoding that holds all its characters and tested for being
random: equal use of the alphabet (chi-squared), runs above and below the
middle, and correlation of neighbours.  The combined p-value says how badly
the token fits a random string.  Ordinary words fail; which p-values count
as failing is set per length band by controlling the false discovery rate
over all documents.  Tokens that do not fail are taken for keys.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import annotate, summarize

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: An equals sign belongs to a token only as padding at its end, so that the value in NAME=VALUE is a token by itself.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:={1,6}(?![A-Za-z0-9+/_=-]))?")

KINDS = ("assign", "access", "hex", "random")
ALPHABETS = (
    "0123456789",
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
)
#: Shortest tokens of each length band; longer tokens give the tests more power.
BANDS = (20, 24, 32, 48, 64, 128)
FALSE_DISCOVERIES = 0.05
#: p-values are counted in bins of a quarter of a power of ten.
BINS = 200
REDACTED = "[SECRET]"


def normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str) -> float:
    """Combined p-value of the tests under the claim that the token is random."""
    token = token.replace("-", "+").replace("_", "/").rstrip("=")
    alphabet = next((a for a in ALPHABETS if not set(token) - set(a)), None)
    if alphabet is None or len(token) < BANDS[0] or len(alphabet) == 10:
        return 0.0
    n, size = len(token), len(alphabet)
    x = np.array([alphabet.index(c) for c in token], float)
    bins = max(2, min(size, n // 5))
    seen = np.bincount((x * bins // size).astype(int), minlength=bins)
    share = np.bincount(np.arange(size) * bins // size, minlength=bins) / size
    chi, free = float(((seen - n * share) ** 2 / (n * share)).sum()), bins - 1
    uniform = math.erfc(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(4 / (9 * free))) / 2
    high = x >= size / 2
    above, below = int(high.sum()), int(n - high.sum())
    if not above or not below or x.std() == 0:
        return 0.0
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 2 * above * below / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    serial = float(((x[1:] - x.mean()) * (x[:-1] - x.mean())).sum() / (n * x.var())) * math.sqrt(n)
    half = -sum(math.log(max(p, 1e-80)) for p in (uniform, normal_tail((runs - mean) / spread), normal_tail(serial)))
    return math.exp(-half) * (1 + half + half * half / 2)


def is_value(token: re.Match) -> bool:
    """Whether a token is no name to which something is assigned without a blank."""
    return not token.string.startswith("=", token.end())


def band_of(size: int) -> int:
    return sum(size >= least for least in BANDS) - 1


def bin_of(p: float) -> int:
    """Bins run from unlikely (0) to likely (BINS - 1)."""
    return max(0, BINS - 1 + math.floor(4 * math.log10(max(p, 1e-80))))


def failing_bins(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> list[int]:
    """For each length band, the first bin whose tokens pass as random.

    The Benjamini-Hochberg rule over the p-values of all tokens in all
    documents, counted per band and bin.
    """

    def count(lists: Iterator[list]) -> Iterator[dict]:
        found: Counter = Counter()
        for texts in lists:
            for text in texts:
                for token in (m[0] for m in TOKEN.finditer(text or "") if is_value(m)):
                    found[band_of(len(token)), bin_of(randomness(token))] += 1
        yield {"band": [k[0] for k in found], "bin": [k[1] for k in found], "n": list(found.values())}

    counts = np.zeros((len(BANDS), BINS))
    for row in summarize(docs, "band int, bin int, n long", count).groupBy("band", "bin").agg(F.sum("n").alias("n")).collect():
        counts[row.band, row.bin] = row.n
    highest = 10.0 ** ((np.arange(BINS) - BINS + 2) / 4)
    passing = []
    for band in counts:
        failing = np.flatnonzero(np.cumsum(band) * rate >= highest * max(band.sum(), 1))
        failing = failing[highest[failing] <= rate]
        # A token that random strings match less than once in a thousand never passes.
        passing.append(max(int(failing[-1]) + 1 if len(failing) else 0, bin_of(1e-3)))
    return passing


def find_secrets(text: str, passing: list[int]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each secret, in order; kinds index ``KINDS``."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    tokens = [(m.start(), m[0], is_value(m)) for m in TOKEN.finditer(text)]
    for at, token, _ in tokens:
        found += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(token)]
    known = list(found)
    for at, token, value in tokens:
        if value and bin_of(randomness(token)) >= passing[band_of(len(token))] and not any(
                start < at + len(token) and at < end for start, _, end in known):
            found.append((at, 3, at + len(token)))
    return sorted(found)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join(out) + text[at:]


def scan_secrets(docs: DataFrame, passing: list[int], keep: list[str] | None = None,
                 with_text: bool = False) -> DataFrame:
    """Count and list the secrets of every document.

    Spans are ``kind:start:end`` in characters, end exclusive, by start and
    kind.  ``base_sha256`` digests those of the known formats.  With
    ``with_text`` the column ``redacted`` holds the text with every secret
    replaced.  Null and empty texts have no secrets; a null text stays null.
    """

    def joined(spans: list) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def work(texts: list) -> dict:
        out = defaultdict(list)
        for text in texts:
            spans = find_secrets(text or "", passing)
            for kind, name in enumerate(KINDS[:3]):
                out[f"n_{name}"].append(sum(s[1] == kind for s in spans))
            out["base_sha256"].append(hashlib.sha256(joined([s for s in spans if s[1] < 3]).encode()).hexdigest())
            out["spans"].append(joined(spans))
            if with_text:
                out["redacted"].append(redact(text, spans) if spans else text)
        return out

    return annotate(docs, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
                          + ", redacted string" * with_text, work, keep)
