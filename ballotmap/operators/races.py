"""Reports on whole races: the seats of a council and sections that depart from their zone.

Both take current returns, one row per section, office and ballot number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotmap.functions.numeric import sum_or_zero
from ballotmap.functions.text import is_valid_ballot
from ballotmap.operators.tally import BALLOT, COUNT, MUNICIPALITY, OFFICE
from ballotmap.session import materialize


def _race(current: DataFrame, office: str) -> DataFrame:
    """Valid first-round votes of an office."""
    known = F.col(MUNICIPALITY).isNotNull() & F.col(BALLOT).isNotNull() & is_valid_ballot(BALLOT)
    return current.where((F.col("nr_turno") == 1) & (F.col(OFFICE) == office) & known)


def council_seats(current: DataFrame, registry: DataFrame, seats: int = 9, office: str = "Vereador") -> DataFrame:
    """Share out each municipality's seats by highest averages: one row per seat with the elected candidate.

    A party's votes, party-list votes included, are divided by 1, 2, 3 and so on, up to its number of
    candidates with votes. The largest averages win the seats; the k-th of a party goes to its k-th
    candidate by votes. Ties go to the party with more votes, then to the smaller number as text.
    """
    numbers = _race(current, office).groupBy(MUNICIPALITY, BALLOT).agg(sum_or_zero(COUNT).alias("votes"))
    numbers = numbers.withColumn("nr_partido", F.substring(BALLOT, 1, 2))
    party = Window.partitionBy(MUNICIPALITY, "nr_partido")
    ranked = numbers.withColumn("_party", F.sum("votes").over(party)).where((F.length(BALLOT) > 2) & (F.col("votes") > 0))
    ranked = ranked.withColumn("_k", F.row_number().over(party.orderBy(F.desc("votes"), BALLOT)))
    largest = Window.partitionBy(MUNICIPALITY).orderBy(F.desc(F.col("_party") / F.col("_k")), F.desc("_party"), "nr_partido")
    elected = ranked.withColumn("seat", F.row_number().over(largest)).where(F.col("seat") <= seats)
    names = registry.where(F.col(OFFICE) == office).groupBy(F.col("sg_ue").alias(MUNICIPALITY), F.col("nr_candidato").alias(BALLOT))
    named = elected.join(names.agg(F.min("nm_urna_candidato").alias("ballot_name")), [MUNICIPALITY, BALLOT], "left")
    return named.select(MUNICIPALITY, "seat", "nr_partido", BALLOT, "votes", "ballot_name")


def unusual_sections(current: DataFrame, office: str = "Prefeito") -> DataFrame:
    """Distance of each section's result from that of its zone's other sections, from 0 (equal) to 1.

    It is half the sum of the differences between the shares of all ballot numbers, and null if the
    section or the others have no votes.
    """
    zone = [MUNICIPALITY, "nr_zona"]
    section = [*zone, "nr_secao"]
    votes = materialize(_race(current, office).groupBy(*section, BALLOT).agg(sum_or_zero(COUNT).alias("votes")), "section-ballots")
    of_ballot = votes.groupBy(*zone, BALLOT).agg(F.sum("votes").alias("ballot"))
    of_zone = votes.groupBy(*zone).agg(F.sum("votes").alias("zone"))
    of_section = votes.groupBy(*section).agg(F.sum("votes").alias("section"))
    others = F.col("zone") - F.col("section")
    apart = F.abs(F.try_divide("votes", "section") - F.try_divide(F.col("ballot") - F.col("votes"), others))
    rows = votes.join(of_section, section).join(of_ballot, [*zone, BALLOT]).join(of_zone, zone)
    sums = rows.groupBy(*section, "section", "zone").agg(F.sum(apart).alias("apart"), F.sum("ballot").alias("met"))
    # Numbers without votes in the section differ by their whole share among the others.
    distance = (F.col("apart") + F.try_divide(F.col("zone") - F.col("met"), others)) / 2
    return sums.select(*section, F.col("section").alias("votes"), F.when((F.col("section") > 0) & (others > 0), distance).alias("distance"))
