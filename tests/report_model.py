"""A plain-Python statement of the report parsing rules, used to check the Spark operators.

It shares no code with the library: it decodes, splits and parses one delivery at a time with
Python's own string and regular-expression functions.
"""

from __future__ import annotations

import re

METRICS = [
    "homicidio_doloso",
    "latrocinio",
    "lesao_corporal_morte",
    "policiais_vitimas",
    "intervencao_policial",
    "mvi_absoluto",
    "mvi_taxa",
]
MEASURES = [f"{m}_{side}" for m in METRICS for side in ("prev", "curr")] + ["mvi_variacao_pct"]
NULL_TOKENS = {"", "-", "(-)", "NaN", "None"}
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
FOOTNOTE = re.compile(r"\s*\(\d+\)")


def decode(body: bytes) -> str:
    text = body.decode("utf-8", errors="ignore").replace("\ufffd", "")
    return text[1:] if text.startswith("\ufeff") else text


def lines_of(body: bytes) -> list[str]:
    text = decode(body)
    if text == "":
        return []
    parts = re.split(r"\r\n|\r|\n", text)
    if re.search(r"(\r\n|\r|\n)\Z", text):
        parts = parts[:-1]
    return parts


def parse_number(cell: str | None) -> float | None:
    if cell is None:
        return None
    s = cell.strip()
    if s in NULL_TOKENS:
        return None
    s = s.replace(" ", "").replace(",", ".")
    return float(s) if NUMBER.fullmatch(s) else None


def clean_name(name: str | None) -> str | None:
    if name is None:
        return None
    return FOOTNOTE.sub("", name).strip()


def block(body: bytes, first: int, end: int) -> list[tuple[int, str]]:
    return [(n, line) for n, line in enumerate(lines_of(body)) if first <= n < end]


def silver_rows(files, layouts) -> dict[tuple[int, int], dict]:
    """(file_id, line_no) -> silver row for every delivery with a layout."""
    by_path = {r["source_file"]: r for r in layouts}
    out = {}
    for f in files:
        lay = by_path.get(f["source_file"])
        if lay is None:
            continue
        for n, line in block(f["body"], lay["first_line"], lay["end_line"]):
            fields = [p.strip() for p in line.split(";")]
            if fields[0] == "":
                continue
            fields = (fields + [None] * 16)[:16]
            row = {
                "file_id": f["file_id"],
                "source_file": f["source_file"],
                "line_no": n,
                "year_prev": lay["year_prev"],
                "year_curr": lay["year_curr"],
                "location": clean_name(fields[0]),
            }
            for name, cell in zip(MEASURES, fields[1:]):
                row[name] = parse_number(cell)
            out[(f["file_id"], n)] = row
    return out
