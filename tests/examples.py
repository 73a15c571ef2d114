"""A synthetic test corpus small enough to score by hand."""

import json
from collections.abc import Iterable
from pathlib import Path

SIX_DOCUMENTS = [
    ("books", "The plot, the PLOT! great item"),
    ("books", "Plot twist; great item"),
    ("tools", "great drill 18V item"),
    ("tools", "drill-bit item"),
    ("toys", "a<br>b café item"),
    ("toys", "item 42"),
]

EXPECTED_RANKING = [
    ("books", 1, "plot", 6.0),
    ("books", 2, "great", 3.0),
    ("books", 3, "twist", 2.4),
    ("tools", 1, "drill", 6.0),
    ("tools", 2, "bit", 2.4),
    ("tools", 3, "great", 0.0),
    ("toys", 1, "a<br>b", 2.4),
    ("toys", 2, "caf", 2.4),
]

EXPECTED_REPORT = """\
books plot:6.0 great:3.0 twist:2.4
tools drill:6.0 bit:2.4 great:0.0
toys a<br>b:2.4 caf:2.4
a<br>b bit caf drill great plot twist
"""


def make_review_line(category: str | None, text: str | None, **fields) -> str:
    """Serialize one review as a JSON line."""
    return json.dumps({"category": category, "reviewText": text, **fields})


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_reviews(
    path: Path, documents=SIX_DOCUMENTS, extra_lines: Iterable[str] = ()
) -> str:
    """Write documents as a JSON Lines file and return its path."""
    return write_lines(
        path, [*(make_review_line(*document) for document in documents), *extra_lines]
    )


def read_part_files(directory: Path) -> str:
    """Return the concatenated text of a directory's part files, in filename order."""
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(directory.glob("part-*"))
    )
