"""Which columns follow from which others.

A set of columns determines another column when few rows have to be left out for
rows that agree throughout the set to agree in that column too.  The search goes
through the sets by size and skips every set that contains a smaller answer.  It
reads the rows once: all sets are measured on the distinct combinations of values
with their counts, whose number the columns' values bound, not the rows.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.session import materialize


# Bits of a packed number; the sign bit stays free.
WORD_BITS = 62


def _packed(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, list[list[int]]]:
    """Distinct combinations of values as numbers, with their row count ``n``.

    Every value gets a number within its column, and the numbers of a row stand side
    by side in the array ``words``.  Returned with them are each column's bits in every
    word: rows agree in some columns exactly if the words agree in their bits.
    """
    counted = materialize(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")), "combinations")
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value"))
                                 for i, c in enumerate(columns)]))
    # One task numbers the values of a column, not its rows.
    codes = materialize(counted.select(values.alias("v")).select("v.*").distinct().withColumn(
        "code", F.row_number().over(Window.partitionBy("place").orderBy("value")).cast("bigint")), "values")
    widths = {r["place"]: r["most"].bit_length()
              for r in codes.groupBy("place").agg(F.max("code").alias("most")).collect()}
    bits, words, used = [], [F.lit(0).cast("bigint")], 0
    for i, column in enumerate(columns):
        width = widths.get(i, 1)
        if used + width > WORD_BITS:
            words.append(F.lit(0).cast("bigint"))
            used = 0
        own = codes.filter(F.col("place") == i).select("value", F.col("code").alias(f"code_{i}"))
        counted = counted.join(own, F.col(column).cast("string").eqNullSafe(own["value"])).drop("value")
        words[-1] = words[-1].bitwiseOR(F.shiftleft(f"code_{i}", used))
        bits.append([0] * (len(words) - 1) + [((1 << width) - 1) << used])
        used += width
    # Every set counts all combinations again, so few of them still are work for all cores.
    packed = counted.select(F.array(*words).alias("words"), "n").repartition(
        rows.sparkSession.sparkContext.defaultParallelism)
    return (materialize(packed, "packed"),
            [b + [0] * (len(words) - len(b)) for b in bits])


def _exceptions(packed: DataFrame, bits: list[list[int]], total: int,
                questions: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """Rows to leave out for each ``(set, dependent)``; a set is a bit mask of columns.

    Every set is counted together with its dependent, so that questions about the
    same columns share a count.  Returns one number for each question.
    """
    def mask(chosen: int) -> list[int]:
        return [sum(own[w] for i, own in enumerate(bits) if chosen >> i & 1) for w in range(len(bits[0]))]

    def kept_bits(these: str) -> Column:
        return F.zip_with("words", these, lambda word, own: word.bitwiseAND(own)).alias("words")

    spark = packed.sparkSession
    together = {chosen: i for i, chosen in enumerate(sorted({s | 1 << d for s, d in questions}))}
    masks = F.lit([mask(chosen) for chosen in together]).cast("array<array<bigint>>")
    groups = (packed.select("words", "n", F.posexplode(masks).alias("together", "mask"))
              .groupBy("together", kept_bits("mask")).agg(F.sum("n").alias("n")))
    asked = spark.createDataFrame(
        [(number, together[s | 1 << d], mask(s)) for number, (s, d) in enumerate(questions)],
        "question int, together int, mask array<bigint>")
    # Rows of a group that may stay: those with its most frequent value.
    most = dict(groups.join(F.broadcast(asked), "together")
                .groupBy("question", kept_bits("mask")).agg(F.max("n").alias("n"))
                .groupBy("question").agg(F.sum("n")).collect())
    return {question: total - most.get(number, 0) for number, question in enumerate(questions)}


def minimal_dependencies(rows: DataFrame, columns: list[str], tolerance: float = 0.01) -> DataFrame:
    """``determinants, dependent, exceptions`` for every smallest determining set.

    A set determines a column when the exceptions are at most ``tolerance`` of the
    rows.  Sets are written in the order of ``columns``, joined by commas; the empty
    set determines a column that is constant but for exceptions.  Nulls equal each
    other.  In an empty table the empty set determines every column.
    """
    packed, bits = _packed(rows, columns)
    total = packed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    allowed = Fraction(str(tolerance)) * total
    answers: dict[int, dict[int, int]] = {d: {} for d in range(len(columns))}
    # A column without any exception splits no group, so no smallest set holds it.
    usable = set(range(len(columns)))
    searched = set(usable)

    for size in range(len(columns)):
        questions = []
        for dependent in sorted(searched):
            for chosen in combinations(sorted(usable - {dependent}), size):
                mask = sum(1 << i for i in chosen)
                if not any(found & mask == found for found in answers[dependent]):
                    questions.append((mask, dependent))
        if not questions:
            break
        for (mask, dependent), n in _exceptions(packed, bits, total, questions).items():
            if n <= allowed:
                answers[dependent][mask] = n
        if size == 0:
            usable -= {d for d in usable if answers[d].get(0) == 0}
            searched -= {d for d in searched if 0 in answers[d]}
        if size == 1:
            # More columns never mean more exceptions: where all columns that do not
            # suffice alone fail together, no set of them can succeed.
            widest = {d: sum(1 << i for i in usable - {d} if 1 << i not in answers[d])
                      for d in searched}
            if widest:
                least = _exceptions(packed, bits, total, [(m, d) for d, m in widest.items()])
                searched = {d for d, m in widest.items() if least[m, d] <= allowed}

    found = [(",".join(c for i, c in enumerate(columns) if mask >> i & 1), columns[dependent], n)
             for dependent, sets in answers.items() for mask, n in sets.items()]
    return rows.sparkSession.createDataFrame(
        found, "determinants string, dependent string, exceptions bigint")
