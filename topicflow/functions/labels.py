"""The label dictionary: raw labels to public topic codes and back.

Three label spaces stay apart. *Names* are the raw strings annotators
wrote. *Codes* are the public integers of the ``categories`` table, with
one fallback code (``other``, 0) for anything that is not exactly one of
the known names. *Class indices* are the dense 0..K-1 positions of the
codes present in a training set, which is what MLlib models predict.

The dictionary is a handful of rows, so it is read once (with a size
check) and inlined into expressions as literal maps: encoding and
decoding are then plain projections with no join.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A label dictionary larger than this is not a dictionary; refuse to inline it.
MAX_CATEGORIES = 10_000
#: The characters with Unicode's White_Space property.
WHITE_SPACE = ("\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class LabelCodec:
    """Exact, case-sensitive mapping between label names and topic codes."""

    names: tuple[tuple[int, str], ...]
    fallback_code: int = 0
    fallback_name: str = "other"

    @classmethod
    def from_table(cls, categories: DataFrame, fallback_code: int = 0) -> "LabelCodec":
        """Build the codec from a ``(code, name)`` table such as ``categories``."""
        rows = categories.select("code", "name").limit(MAX_CATEGORIES + 1).collect()
        if len(rows) > MAX_CATEGORIES:
            raise ValueError(f"label dictionary has more than {MAX_CATEGORIES} rows")
        pairs = sorted((int(r["code"]), r["name"]) for r in rows)
        codes = [c for c, _ in pairs]
        if len(set(codes)) != len(codes):
            raise ValueError("label dictionary repeats a code")
        fallback_name = next((n for c, n in pairs if c == fallback_code), "other")
        return cls(tuple(pairs), fallback_code, fallback_name)

    @property
    def codes(self) -> list[int]:
        return [c for c, _ in self.names]

    def name_of(self, code: int) -> str:
        return dict(self.names).get(code, self.fallback_name)

    def _name_to_code(self) -> Column:
        kv = []
        for code, name in self.names:
            if code != self.fallback_code:
                kv += [F.lit(name), F.lit(code)]
        return F.create_map(*kv)

    def _code_to_name(self) -> Column:
        kv = []
        for code, name in self.names:
            kv += [F.lit(code), F.lit(name)]
        return F.create_map(*kv)

    def encode(self, label: Column | str) -> Column:
        """Code of a raw label; null, variants and unknown labels give the fallback."""
        return F.coalesce(F.try_element_at(self._name_to_code(), _col(label)),
                          F.lit(self.fallback_code)).cast("int")

    def decode(self, code: Column | str) -> Column:
        """Name of a code; any code outside the dictionary gives the fallback name.

        A null code stays null, so rows that were never scored stay unnamed.
        """
        c = _col(code)
        return F.when(c.isNotNull(), F.coalesce(
            F.try_element_at(self._code_to_name(), c.cast("int")), F.lit(self.fallback_name)))


@dataclass(frozen=True)
class ClassIndex:
    """Dense class indices for the codes present on a training side."""

    codes: tuple[int, ...]

    @classmethod
    def from_codes(cls, codes: Sequence[int]) -> "ClassIndex":
        ordered = tuple(sorted({int(c) for c in codes}))
        if not ordered:
            raise ValueError("no class is present on the training side")
        return cls(ordered)

    def to_index(self, code: Column | str) -> Column:
        """0-based position of the code among the training classes (as a double)."""
        pos = F.array_position(F.array(*[F.lit(c) for c in self.codes]), _col(code))
        return F.when(pos > 0, (pos - 1).cast("double"))

    def to_code(self, index: Column | str) -> Column:
        """Public code of a predicted class index."""
        idx = _col(index)
        arr = F.array(*[F.lit(c) for c in self.codes])
        return F.when(idx.isNotNull(), F.element_at(arr, idx.cast("int") + 1)).cast("int")


def bare_form(text: str) -> str:
    """The text without accents, upper case, dotless i and outer white space."""
    letters = (c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return "".join(letters).lower().replace("ı", "i").strip(WHITE_SPACE)


@F.pandas_udf(StringType())
def _bare_forms(texts: pd.Series) -> pd.Series:
    return texts.map({text: bare_form(text) for text in texts.dropna().unique()})


def repaired_code(codec: LabelCodec, categories: DataFrame, label: Column | str) -> Column:
    """The label's code, or that of the topic whose name or English name it misspells.

    Only labels that fall to the fallback are looked at again, and only
    accents, case and outer white space may differ. If two topics have the same
    bare name, the smaller code counts.
    """
    spellings: dict[str, int] = {}
    for row in sorted(categories.select("code", "name", "name_en").collect()):
        for name in (row["name"], row["name_en"]):
            if name is not None and row["code"] != codec.fallback_code:
                spellings.setdefault(bare_form(name), row["code"])
    code = codec.encode(label)
    if not spellings:
        return code
    known = F.create_map(*[F.lit(x) for pair in spellings.items() for x in pair])
    unknown = F.when(code == codec.fallback_code, _col(label))
    return F.coalesce(F.try_element_at(known, _bare_forms(unknown)), code).cast("int")
