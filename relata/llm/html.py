"""Main text of web pages by the maximum-scoring run of tokens."""

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.labelled_pages import labelled_pages

# An unfinished comment, script, tag or quoted value reaches to the end of the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^>\"'])*+)(?:>|\Z)|([^<]+|<)",
    re.I | re.S,
)
INLINE = {"a", "abbr", "b", "br", "code", "em", "i", "img", "small", "span", "strong", "sub", "sup", "u", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
PAGE = {"html", "body", "main", "article"}
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
ATTRIBUTE = re.compile(r"([^\s=/\"'>]++)\s*+=\s*+(?:\"([^\"]*+)\"?|'([^']*+)'?|([^\s\"'>]++))")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BESIDE = "beside the marked text"
# Open elements that a start tag ends when their own end tags were left out.
ENDED = dict.fromkeys(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split(), {"p"}
) | {
    "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "option": {"option"},
    "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"}, "tbody": {"p", "td", "th", "tr", "thead", "tbody"},
}


def element_traits(name: str, attributes: str) -> frozenset[str]:
    """What may tell whether an element holds main text: its tag and the words of its class and id."""
    if name in PAGE:
        return frozenset()
    named = (a or b or c for key, a, b, c in ATTRIBUTE.findall(attributes) if key.lower() in ("class", "id"))
    words = {"." + w.lower().removesuffix("s") for value in named for w in NAME_WORD.findall(value)}
    return frozenset(words | {name})


def tokens(page: str, known: dict[str, float] | None = None) -> Iterator[tuple[str, str, bool, frozenset[str]]]:
    """(tag or empty, text, in the marked element, traits of all open block elements).

    The marked element is article, or main on pages without one. Only ``known`` traits are kept,
    if given. Elements end where HTML ends them, also without their end tags.
    """
    marked = next((m for m in ("article", "main") if re.search(rf"<{m}\b", page, re.I)), None)
    around = frozenset([BESIDE] if marked else [])
    opened: list[tuple[str, frozenset[str]]] = []
    count = Counter()

    def close_last() -> str:
        name = opened.pop()[0]
        count[name] -= 1
        return name

    for m in TOKEN.finditer(page):
        close, name, attributes, text = m[2], (m[3] or "").lower(), m[4] or "", m[5]
        if opened and opened[-1][0] == "head" and (text.strip() if text is not None else name and not close and name not in IN_HEAD):
            close_last()
        if name and close and count[name] or name == "body" and count["head"]:
            while close_last() != (name if close else "head"):
                pass
        elif name and not close:
            while opened and opened[-1][0] in ENDED.get(name, ()):
                close_last()
        traits = opened[-1][1] if opened else around
        if name and not close and name not in VOID and name not in INLINE:
            own = element_traits(name, attributes)
            own = own if known is None else own & known.keys()
            if name in ("article", "main"):
                # A form around the main text is the page's own.
                traits = traits - ({"form", BESIDE} if name == marked else {"form"})
            elif not own <= traits:
                traits = traits | own
            opened.append((name, traits))
            count[name] += 1
        if text is not None or name:
            yield name, text or "", bool(marked and count[marked]), traits


def learn_weights(pages: list[str], steps: int = 30, decay: float = 0.05) -> dict[str, float]:
    """Log odds that each trait adds to a word's lying in the main text; the empty trait is any word's.

    A logistic regression over the different sets of traits, each weighted by the logarithm of its
    words, so that frequent layouts do not drown rare ones. Every set counts once more without the
    mark, for pages that mark nothing.
    """
    words = defaultdict(lambda: [0, 0])
    for page in pages:
        for _, text, inside, traits in tokens(page):
            if n := len(text.split()):
                for own in {traits, traits - {BESIDE}}:
                    words[own][inside] += n
    names = sorted({t for traits in words for t in traits})
    place = {t: i + 1 for i, t in enumerate(names)}
    x = np.zeros((len(words), len(names) + 1))
    x[:, 0] = 1
    for row, traits in zip(x, words):
        row[[place[t] for t in traits]] = 1
    outside, inside = np.array(list(words.values()), float).reshape(-1, 2).T
    weight, share = np.log1p(outside + inside), inside / np.maximum(1, outside + inside)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (share - p)) - decay * w
        w += np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + decay * np.eye(len(w)), slope)
    return dict(zip(["", *names], w.tolist()))


def scored_tokens(page: str, weights: dict[str, float]) -> list[tuple[str, str, float]]:
    """(tag, text, score): a word scores its log odds; a block tag costs its surprise in main text.

    Inside the element that marks the main text nothing counts against it: text with odds below
    zero is empty there.
    """
    odds: dict[frozenset[str], float] = {}
    out = []
    for name, text, inside, traits in tokens(page, weights):
        if traits not in odds:
            odds[traits] = weights[""] + sum(weights[t] for t in traits)
        score = odds[traits]
        if not name:
            text = "" if inside and score < 0 else text
            out.append(("", text, score * len(text.split())))
        else:
            out.append((name, "", 0.0 if inside or name in INLINE else -math.log1p(math.exp(min(50.0, -score)))))
    return out


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the greatest sum; empty if none is above zero."""
    best, start, total, span = 0.0, 0, 0.0, (0, 0)
    for i, score in enumerate(scores):
        total += score
        if total > best:
            best, span = total, (start, i + 1)
        if total <= 0:
            total, start = 0.0, i + 1
    return span


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Blocks of the best contiguous run, joined by blank lines; empty for null or no content.

    Text inside the run that scores against it, such as an advert between paragraphs, is left out.
    """
    found = scored_tokens(page or "", weights)
    blocks: list[list[str]] = [[]]
    for name, text, score in found[slice(*best_run([score for *_, score in found]))]:
        if not name:
            blocks[-1].append(text if score >= 0 else "")
        elif name == "br":
            blocks[-1].append(" ")
        elif name not in INLINE:
            blocks.append([])
    return "\n\n".join(t for b in blocks if (t := " ".join(html.unescape("".join(b)).split())))


def extract_text(pages: DataFrame, labelled: DataFrame, sample_rows: int = 500) -> DataFrame:
    """``pages`` with text (a column of that name is replaced); empty for null or empty html.

    Scores come from at most ``sample_rows`` rows of ``labelled`` whose article element marks the
    main text, and from a few small pages that the library brings along.
    """
    marked = labelled.where("html like '%<article%'").select("page_id", "html")
    last = marked.select("page_id").orderBy("page_id").limit(sample_rows).agg(F.max("page_id")).first()[0]
    rows = marked.where(F.col("page_id") <= F.lit(last)).select("html").limit(sample_rows).collect()
    weights = learn_weights(labelled_pages() + [r[0] for r in rows])

    @F.pandas_udf("string")
    def extract(data: pd.Series) -> pd.Series:
        return data.map(lambda page: main_text(page, weights))

    return pages.withColumn("text", extract("html"))


def html_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_text(pages, pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
