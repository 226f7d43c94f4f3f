"""Sainte-Laguë apportionment for any number of assemblies and parties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from candleworks.operators.joins import join_summary
from candleworks.operators.numbering import number_rows


def allocate_sainte_lague(parties: DataFrame) -> DataFrame:
    """Allocate `seats` per `assembly` and `party`, given positive `votes` and the assembly's total seats in `house`.

    Seats go to the highest quotients votes / 1, votes / 3, votes / 5, ..., with ties broken by ascending `party`. This
    is equivalent to rounding each party's share of a house size within half a seat per party of the actual size. That
    bounds each party's seat count, so only a few quotients per party need ranking, regardless of house size.
    """
    totals = parties.groupBy("assembly").agg(
        F.sum("votes").alias("all_votes"), (count("*") / 2).alias("leeway")
    )
    seat_bounds = join_summary(parties, totals, ["assembly"]).selectExpr(
        "assembly",
        "party",
        "votes",
        "house",
        "greatest(0, floor(votes / all_votes * (house - leeway) - 0.5)) AS sure",
        "ceil(votes / all_votes * (house + leeway) + 0.5) AS possible",
    )
    quotients = seat_bounds.withColumn(
        "seat", expr("explode(sequence(sure + 1, possible))")
    )
    ranked = number_rows(
        quotients, ["assembly", expr("votes / (2 * seat - 1)").desc(), "party"], "place"
    )
    cutoff_rank = expr(
        "min(place) + max(house) - sum(if(seat = possible, sure, 0)) AS first_loser"
    )
    with_cutoff = join_summary(
        ranked, ranked.groupBy("assembly").agg(cutoff_rank), ["assembly"]
    )
    return with_cutoff.groupBy("assembly", "party").agg(
        expr("max(sure) + count_if(place < first_loser) AS seats")
    )
