"""Case- and accent-insensitive comparison of names.

Artist names, titles, countries and genders are compared after Unicode full
case folding and canonical decomposition with the combining marks removed:
'Beyoncé', 'BEYONCE' and 'beyonce' fold to one key, while spaces and every
other character still count. The fold runs inside the JVM through ICU, which
ships with Spark and is called by reflection, so it needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_name(c: Column | str) -> Column:
    """Comparison key of a name: case-folded, decomposed, combining marks dropped."""
    c = F.col(c) if isinstance(c, str) else c
    # reflect() evaluates eagerly, so never hand it a NULL; the outer when() restores it.
    folded = F.call_function(
        "reflect", F.lit("com.ibm.icu.lang.UCharacter"), F.lit("foldCase"), F.coalesce(c, F.lit("")), F.lit(True)
    )
    decomposed = F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), folded, F.lit(False)
    )
    return F.when(c.isNotNull(), F.regexp_replace(decomposed, r"\p{Mn}", ""))
