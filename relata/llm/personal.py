"""Personal data in texts: fixed patterns, and a linear-chain CRF over word shapes."""

import re
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARK = re.compile("[0-9@]")
CONTEXT = 2  # words on each side of a marked one that the tagger sees

# Made-up labelled rows: words, then one tag for each ("-" for none).
LABELLED = [
    ("write to jo.doe@mail.example.org now", "- - email -"), ("mail x_1@example.com, please", "- email -"),
    ("call (555) 010-2030 today", "- phone phone -"), ("tel 555-010-2030 or so", "- phone - -"), ("ring (020) 555-0199", "- phone phone"),
    ("from 10.20.30.40 at night", "- ip - -"), ("host 192.168.0.12 is up", "- ip - -"),
    ("card 4111-1111-1111-1111 used", "- card -"), ("paid 5500-0000-0000-0004", "- card"),
    ("version 2.0. of 2004", "- - - -"), ("in 1999 for 35 days", "- - - - -"), ("key AKIAQ7W2E9R4 here", "- - -"),
    ("password=7f3a9c21b0 set", "- -"), ('token "0641917ea4e9feb9" old', "- - -"), ("number 4650195898803591 lost", "- - -"),
    ("his ssn 219-09-9999 was shown", "- - - - -"), ("ssn is 457-55-5462", "- - -"), ("phone 020-55-0199 or mail", "- phone - -"),
    ("order 555-010-2031 has shipped", "- - - -"), ("invoice 555-012-7788 is due", "- - - -"), ("part no 555-010-9000 fits", "- - - -"),
    ("call me at 555-012-7788", "- - - phone"), ("fax 555-010-9000 is off", "- phone - -"), ("phone is 555-014-1234", "- - phone"),
    ("about 1,200 or 3.5% more", "- - - - -"), ("on 2020-01-31 at 10:30", "- - - -"), ("section 3. and 4.1", "- - - -"),
]


def luhn(digits: str) -> bool:
    twice = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def email_spans(text: str) -> list[tuple[str, int, int]]:
    """Addresses from left to right. Each @ is looked at once, so long words take linear time."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not LOCAL_END.match(text, start - 1):
            start -= 1
        free = at + 1
        if start < at and (domain := AT_DOMAIN.match(text, at)):
            free = domain.end()
            out.append(("email", start, free))
        at = text.find("@", free)
    return out


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Pattern matches as (kind, start, end), by kind, then start."""
    out = email_spans(text)
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split("."))]
    for kind, pattern, low, high in (("card", CARD, 13, 19), ("phone", PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                out.append((kind, *m.span()))
    return out


def features(words: list[str], i: int) -> list[str]:
    """The shape of word ``i``, and the plain words around it."""
    shape = re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]", "0", words[i].strip('.,;:!?"'))))
    own = [f"shape={shape}", f"short={re.sub('0+', '0', shape)}", f"at={'@' in words[i]}", f"letters={'a' in shape.lower()}"]
    before, after = words[max(i - CONTEXT, 0) : i], words[i + 1 : i + 1 + CONTEXT]
    return own + [f"{side}={w.lower().strip('.,;:!?')}" for side, near in (("before", before), ("after", after)) for w in near if not MARK.search(w)]


class ShapeTagger:
    """Linear-chain CRF; tag 0 is none. Words without digit or @ never belong to a span, but the
    words beside them are judged by them."""

    def __init__(self, labelled: list[tuple[str, str]], steps: int = 300):
        rows = []
        for text, tags in labelled:
            rows.append((self.chain(text.split()), [KINDS.index(t) + 1 if t != "-" else 0 for t in tags.split()]))
        self.known = {f: i for i, f in enumerate(sorted({f for fs, _ in rows for w in fs for f in w or []}))}
        k = len(KINDS) + 1
        self.emit, self.move = np.zeros((len(self.known) + 1, k)), np.zeros((k, k))
        for _ in range(steps):
            de, dm = -0.01 * self.emit, -0.01 * self.move
            for fs, tags in rows:
                e, n = self.scores(fs), len(fs)
                ahead, back = [e[0]], [np.zeros(k)]
                for i in range(1, n):
                    ahead.append(e[i] + np.logaddexp.reduce(ahead[-1][:, None] + self.move, 0))
                    back.append(np.logaddexp.reduce(self.move + e[n - i] + back[-1], 1))
                back, total = back[::-1], np.logaddexp.reduce(ahead[-1])
                for i, tag in enumerate(tags):
                    gap = np.eye(k)[tag] - np.exp(ahead[i] + back[i] - total)
                    for f in fs[i] or []:
                        de[self.known[f]] += gap
                    if i:
                        dm -= np.exp(ahead[i - 1][:, None] + self.move + e[i] + back[i] - total)
                        dm[tags[i - 1], tag] += 1
            self.emit += 0.1 * de
            self.move += 0.1 * dm

    @staticmethod
    def chain(words: list[str]) -> list[list[str] | None]:
        """The features of each word; None for a plain word."""
        return [features(words, i) if MARK.search(w) else None for i, w in enumerate(words)]

    def scores(self, chain: list[list[str] | None]) -> np.ndarray:
        plain = np.array([0.0] + [-1e9] * len(KINDS))
        return np.array([plain if fs is None else self.emit[[self.known.get(f, -1) for f in fs]].sum(0) for fs in chain])

    def decode(self, runs: list[list[str]]) -> list[np.ndarray]:
        """Best tags of each run of words; runs of one length are decoded together."""
        out: list = [None] * len(runs)
        for n in {len(r) for r in runs}:
            own = [i for i, r in enumerate(runs) if len(r) == n]
            e = np.stack([self.scores(self.chain(runs[i])) for i in own])
            best, via = e[:, 0], []
            for i in range(1, n):
                paths = best[:, :, None] + self.move
                via.append(paths.argmax(1))
                best = paths.max(1) + e[:, i]
            tags = [best.argmax(1)]
            for step in reversed(via):
                tags.append(step[np.arange(len(own)), tags[-1]])
            for i, row in zip(own, np.stack(tags[::-1], 1)):
                out[i] = row
        return out


def marked_runs(text: str) -> list[list[tuple[int, int]]]:
    """Words that hold a digit or @, with up to ``CONTEXT`` words on both sides, as spans."""
    runs: list[list[tuple[int, int]]] = []
    if not MARK.search(text):
        return runs
    recent: deque[tuple[int, int]] = deque(maxlen=CONTEXT)
    left = 0
    for m in re.finditer(r"\S+", text):
        if MARK.search(m[0]):
            if not left:
                runs.append(list(recent))
            recent.clear()
            left = CONTEXT + 1
        if left:
            runs[-1].append(m.span())
            left -= 1
        else:
            recent.append(m.span())
    return runs


def find_personal_data(docs: DataFrame, labelled: list[tuple[str, str]]) -> DataFrame:
    """``docs`` with base and spans, both kind:start:end lists; a null or empty text has none.

    base holds the pattern matches, spans also what the tagger adds beside them. Columns of ``docs``
    with these names are replaced; repeated rows stay.
    """
    tagger = ShapeTagger(labelled)

    @F.pandas_udf("base string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        runs = [(i, r) for i, t in enumerate(texts) for r in marked_runs(t)]
        tags = tagger.decode([[texts[i][a:b] for a, b in r] for i, r in runs])
        base = [base_spans(t) for t in texts]
        every = [list(b) for b in base]
        for (i, run), row in zip(runs, tags):
            last = None
            for (start, end), tag in zip(run, row):
                end = start + len(texts[i][start:end].rstrip('.,;:!?"'))
                if not tag or any(start < b and a < end for _, a, b in base[i]):
                    last = None
                elif last == tag:
                    every[i][-1] = (*every[i][-1][:2], end)
                else:
                    every[i].append((KINDS[tag - 1], start, end))
                    last = tag
        join = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
        return pd.DataFrame({"base": map(join, base), "spans": map(join, every)})

    kept = F.struct(*(c for c in docs.columns if c not in ("base", "spans")))
    return docs.select(kept.alias("row"), find("text").alias("found")).select("row.*", "found.*")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of pattern matches, their checksum and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), LABELLED)
    counts = [F.regexp_count("base", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
