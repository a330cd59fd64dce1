"""Published queries: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the election tables as parquet
(``section_votes``, ``candidacies``, ``party_list``, ``known_places``,
``gazetteer``). Each function builds its result from the operators of this
package and returns a DataFrame without collecting it. Jobs that write files
put them in a fresh folder under the session's checkpoint root and return what
the files hold when read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.functions.geo import CITY_BOX
from ballotmap.functions.numeric import vote_share
from ballotmap.functions.text import (
    CITY_SUFFIX,
    address_display,
    address_query,
    ballot_label,
    candidate_label,
    location_key,
    party_label,
)
from ballotmap.operators import tally as T
from ballotmap.operators.analytics import (
    candidate_swing_by_zone,
    candidate_top_places,
    candidate_vote_concentration,
    invalid_vote_rate_by_place,
    office_totals_by_municipality,
    party_totals_by_municipality,
    party_totals_by_place,
    place_winners,
    round_comparison,
    top_candidates_by_municipality,
)
from ballotmap.operators.approx import (
    approx_places_per_candidate,
    approx_share_quantiles,
    heavy_candidates,
    sampled_place_totals,
)
from ballotmap.operators.coords import (
    clamp_to_bounds,
    collision_keeper,
    coordinate_collisions,
    impute_missing_coordinates,
    offset_coordinates,
    outside_box_places,
    spread_duplicates,
    spread_until_distinct,
)
from ballotmap.operators.counting import project_counts, race_decided_at
from ballotmap.operators.forecast import first_return_time, projected_final_share
from ballotmap.operators.geocode import (
    filter_pending,
    geocode_fallback_chain,
    geocode_lookup,
    geocode_retry,
    limit_pending,
    upsert_place_coordinates,
)
from ballotmap.operators.ids import dense_ids
from ballotmap.operators.joins import join_candidates, join_location_ids, join_party_prefix, join_valid_totals
from ballotmap.operators.nearest import nearest_places
from ballotmap.operators.quality import (
    address_spelling_variants,
    duplicate_return_rows,
    location_key_collisions,
    null_key_facts,
    party_registry_mismatch,
    registry_conflicts,
    split_vote_returns,
    unknown_party_prefixes,
    unregistered_ballots,
)
from ballotmap.operators.races import council_seats, unusual_sections
from ballotmap.operators.returns import COUNTED, RETURN_KEY, latest_returns, section_result_sheets_from_returns, upsert_returns
from ballotmap.operators.streets import locate_by_house_number
from ballotmap.operators.summary import project_results, sort_summary
from ballotmap.operators.tiles import map_tiles
from ballotmap.plans.export import export_map_files
from ballotmap.plans.locate import locate, locate_two_sources
from ballotmap.plans.tabulate import (
    DEFAULT_MUNICIPALITY,
    FACT_COLUMNS,
    initial_locations,
    tabulate,
    tabulate_all_municipalities,
)
from ballotmap.session import materialize, scratch_path
from ballotmap.sources import documents as docs
from ballotmap.sources import tables
from ballotmap.sources.versions import PartedTable, VersionedTable

HOT = DEFAULT_MUNICIPALITY

VOTE_ROW_COLUMNS = (
    "dt_carga",
    "nr_turno",
    "cd_municipio",
    "nr_zona",
    "nr_secao",
    "ds_cargo",
    "nr_votavel",
    "nm_votavel",
    "qt_votos",
    "sq_candidato",
    "nm_local_votacao",
    "ds_local_votacao_endereco",
)


def _hot_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.filter_municipality(tables.section_votes(spark, data_dir), HOT)


def _hot_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.registry_of(tables.candidacies(spark, data_dir), HOT)


# ---------------------------------------------------------------- filters and keys


def filter_municipality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote rows of the capital, by exact text equality on the municipality code."""
    return _hot_votes(spark, data_dir).select(*VOTE_ROW_COLUMNS)


def filter_offices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote rows of the mayoral race ('Prefeito'), case-sensitive."""
    rows = T.filter_offices(tables.section_votes(spark, data_dir), ["Prefeito"])
    return rows.select(
        "cd_municipio", "ds_cargo", "nr_votavel", "qt_votos", "sq_candidato", "nm_local_votacao",
        "ds_local_votacao_endereco", "nr_turno",
    )


def filter_valid_ballots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote rows other than blank, spoiled or missing ballot numbers."""
    rows = T.filter_valid_ballots(tables.section_votes(spark, data_dir))
    return rows.select(
        "cd_municipio", "ds_cargo", "nr_votavel", "qt_votos", "sq_candidato", "nm_local_votacao",
        "ds_local_votacao_endereco",
    )


def location_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place key of every distinct (place name, raw address) pair."""
    pairs = tables.section_votes(spark, data_dir).select(T.PLACE_NAME, T.ADDRESS).distinct()
    return pairs.withColumn(T.PLACE_KEY, location_key(T.PLACE_NAME, T.ADDRESS))


def address_display_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display address of every distinct raw address."""
    addresses = tables.section_votes(spark, data_dir).select(T.ADDRESS).distinct()
    return addresses.withColumn("display", address_display(T.ADDRESS, CITY_SUFFIX))


# ---------------------------------------------------------------- tally and dimensions


def valid_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid votes per polling place of the capital, all offices pooled."""
    return T.valid_totals(_hot_votes(spark, data_dir))


def tally_votes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per candidate id and place of the capital, with one row's descriptive columns."""
    return T.public_tally(T.tally_votes(_hot_votes(spark, data_dir)))


def distinct_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registry records of the capital's candidates."""
    return T.distinct_candidates(_hot_registry(spark, data_dir))


def distinct_parties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct party number and acronym pairs of the capital's registry."""
    return T.distinct_parties(_hot_registry(spark, data_dir))


def distinct_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each polling place of the capital once, with display address and name."""
    return T.distinct_locations(T.tally_votes(_hot_votes(spark, data_dir)))


def dense_location_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capital's places numbered 1..N in binary key order."""
    places = T.distinct_locations(T.tally_votes(_hot_votes(spark, data_dir)))
    return dense_ids(places, T.PLACE_KEY).select("location_id", T.PLACE_KEY, "display", "name")


# ---------------------------------------------------------------- joins and labels


def join_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally rows with the registry records of their candidate id (variants repeat rows)."""
    tally = T.public_tally(T.tally_votes(_hot_votes(spark, data_dir)))
    joined = join_candidates(tally, T.distinct_candidates(_hot_registry(spark, data_dir)))
    return joined.select(
        "sq_candidato", "place_key", "votes", "nm_urna_candidato", "nr_candidato", "sg_partido", "nm_partido"
    )


def join_party_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally rows with the party whose number starts their ballot number."""
    tally = T.public_tally(T.tally_votes(_hot_votes(spark, data_dir)))
    joined = join_party_prefix(tally, T.distinct_parties(_hot_registry(spark, data_dir)))
    return joined.select(
        "sq_candidato",
        "place_key",
        "nr_votavel",
        F.col("party_number").alias("nr_partido"),
        F.col("party_pair").alias("party_label"),
    )


def join_valid_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally rows with their place's valid-vote total."""
    tally = T.tally_votes(_hot_votes(spark, data_dir))
    joined = join_valid_totals(T.public_tally(tally), T.totals_from_tally(tally))
    return joined.select("sq_candidato", "place_key", "votes", "total_votes_location")


def vote_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tally row's share of its place's valid vote, rounded half to even."""
    tally = T.tally_votes(_hot_votes(spark, data_dir))
    joined = join_valid_totals(T.public_tally(tally), T.totals_from_tally(tally))
    return joined.select(
        "sq_candidato",
        "place_key",
        "votes",
        "total_votes_location",
        vote_share("votes", "total_votes_location", T.BALLOT).alias("proportion"),
    )


def join_location_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with their dense place id; no fact repeats or drops."""
    tab = tabulate(tables.section_votes(spark, data_dir), tables.candidacies(spark, data_dir), HOT)
    ids = tab.places.select(T.PLACE_KEY, "location_id")
    before_ids = tab.facts.drop("location_id")
    return join_location_ids(before_ids, ids).select("sq_candidato", "place_key", "votes", "location_id")


def candidate_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """'NAME - NUMBER (PARTY)' for every distinct registry record."""
    cols = ("sq_candidato", "nm_urna_candidato", "nr_candidato", "sg_partido")
    records = tables.candidacies(spark, data_dir).select(*cols).distinct()
    return records.withColumn("label", candidate_label("nm_urna_candidato", "nr_candidato", "sg_partido"))


def _labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _hot_votes(spark, data_dir).select("sq_candidato", "nr_votavel", "nm_votavel", "qt_votos")
    registry = _hot_registry(spark, data_dir)
    rows = join_candidates(rows, T.distinct_candidates(registry))
    rows = join_party_prefix(rows, T.distinct_parties(registry))
    return rows


def ballot_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each raw vote row of the capital was cast for (candidate, blank, spoiled, party list)."""
    rows = _labelled_rows(spark, data_dir)
    label = ballot_label(
        candidate_label("nm_urna_candidato", "nr_candidato", "sg_partido"), "nr_votavel", "party_pair"
    )
    return rows.select("sq_candidato", "nr_votavel", "qt_votos", label.alias("label"))


def party_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The party each raw vote row of the capital counts for."""
    rows = join_party_prefix(_hot_votes(spark, data_dir), T.distinct_parties(_hot_registry(spark, data_dir)))
    return rows.select(
        "sq_candidato", "nr_votavel", "nm_votavel", party_label("nr_votavel", "party_pair", "nm_votavel").alias("party")
    )


# ---------------------------------------------------------------- tabulation


def _tabulation(spark: SparkSession, data_dir: str):
    return tabulate(tables.section_votes(spark, data_dir), tables.candidacies(spark, data_dir), HOT)


def tabulate_municipality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capital's labelled facts; the three map files are written alongside."""
    tab = _tabulation(spark, data_dir)
    out = scratch_path(spark, "tabulation")
    docs.sink_keyed_json(initial_locations(tab.places), f"{out}/locations")
    docs.sink_partitioned_json(tab.facts.where(F.col("location_id").isNotNull()), f"{out}/detail")
    docs.sink_summary_csv(tab.summary, f"{out}/summary")
    return tab.facts.select(*FACT_COLUMNS)


def tabulate_all_municipalities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of every municipality, with per-municipality totals, labels and place ids."""
    tab = tabulate_all_municipalities(tables.section_votes(spark, data_dir), tables.candidacies(spark, data_dir))
    out = scratch_path(spark, "tabulation-all")
    by = tab.by
    docs.sink_detail_lines(tab.facts.where(F.col("location_id").isNotNull()), f"{out}/detail", by=by)
    docs.sink_summary_csv(tab.summary, f"{out}/summary", by=by)
    return tab.facts.select(*by, *FACT_COLUMNS)


def candidate_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-candidate label, party, totals and extremes over the capital's facts."""
    return _tabulation(spark, data_dir).summary


def sort_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate summary ranked by candidate id as text."""
    ranked = sort_summary(_tabulation(spark, data_dir).summary)
    return ranked.select("rank", "sq_candidato", "total_votes")


def project_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capital's facts in their published columns and types."""
    return project_results(_tabulation(spark, data_dir).facts)


def null_key_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts that cannot be mapped because the place key or the candidate id is null."""
    return null_key_facts(_tabulation(spark, data_dir).facts)


# ---------------------------------------------------------------- map files


def export_map_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three map files of the capital and return the detail records read back."""
    tab = _tabulation(spark, data_dir)
    out = scratch_path(spark, "map-files")
    files = export_map_files(spark, tab, out)
    return files.detail


def sink_partitioned_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one detail document per candidate and read the records back."""
    tab = _tabulation(spark, data_dir)
    out = scratch_path(spark, "detail")
    docs.sink_partitioned_json(tab.facts.where(F.col("location_id").isNotNull()), out)
    return docs.scan_partitioned_json(spark, out)


def sink_summary_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the candidate summary CSV and read it back with the summary's types."""
    tab = _tabulation(spark, data_dir)
    out = scratch_path(spark, "summary")
    docs.sink_summary_csv(tab.summary, out)
    return docs.scan_summary_csv(spark, out)


def sink_keyed_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write known places as four keyed JSON shards and read them back."""
    out = scratch_path(spark, "keyed")
    docs.sink_keyed_json(tables.known_places(spark, data_dir), out, shards=4)
    return docs.scan_keyed_json(spark, out)


# ---------------------------------------------------------------- locating


def _box():
    return CITY_BOX


def _location(spark: SparkSession, data_dir: str):
    return locate(tables.known_places(spark, data_dir), tables.gazetteer(spark, data_dir), _box())


def filter_pending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known places whose coordinates still need a lookup."""
    return filter_pending(tables.known_places(spark, data_dir)).select("location_id", "address", "name", "lat", "lon")


def limit_pending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five pending places with the smallest ids, for a sample locating run."""
    pending = filter_pending(tables.known_places(spark, data_dir))
    return limit_pending(pending, limit=None, all_records=False, configured=5).select("location_id", "address", "lat", "lon")


def address_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer query text of every known place's address."""
    places = tables.known_places(spark, data_dir)
    return places.select("location_id", "address", address_query("address").alias("query"))


def clamp_to_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known places' coordinates clamped into the city box."""
    box = _box()
    return clamp_to_bounds(tables.known_places(spark, data_dir), box).select("location_id", "lat", "lon")


def coordinate_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of known places whose clamped points coincide at six decimals."""
    return coordinate_collisions(clamp_to_bounds(tables.known_places(spark, data_dir), _box()))


def collision_keeper_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeper or movable mark of every place in a collision group."""
    return collision_keeper(clamp_to_bounds(tables.known_places(spark, data_dir), _box()))


def offset_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located known place moved by a seeded offset of up to 30 m."""
    return offset_coordinates(tables.known_places(spark, data_dir), meters=30.0, seed=7)


def spread_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known places after clamping and one pass of collision spreading."""
    box = _box()
    spread = spread_duplicates(clamp_to_bounds(tables.known_places(spark, data_dir), box), box)
    return spread.select("location_id", "lat", "lon", "moved")


def spread_until_distinct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known places spread round after round until no two points coincide (at most 10 rounds)."""
    box = _box()
    spread = spread_until_distinct(clamp_to_bounds(tables.known_places(spark, data_dir), box), box)
    return spread.select("location_id", "lat", "lon", "rounds")


def geocode_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact gazetteer lookup of every pending place."""
    targets = filter_pending(tables.known_places(spark, data_dir))
    return geocode_lookup(targets, tables.gazetteer(spark, data_dir))


def geocode_retry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup with a case-insensitive second pass for the misses."""
    gaz = tables.gazetteer(spark, data_dir)
    targets = filter_pending(tables.known_places(spark, data_dir))
    return geocode_retry(geocode_lookup(targets, gaz), gaz)


def merge_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known places with the targeted coordinates overwritten by the lookup results."""
    return _location(spark, data_dir).raw


def geocode_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the locating run: targets, misses, hits per pass, found outside the box."""
    return _location(spark, data_dir).coverage


def geocode_fallback_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending places looked up with ever looser address forms."""
    targets = filter_pending(tables.known_places(spark, data_dir))
    return geocode_fallback_chain(targets, tables.gazetteer(spark, data_dir))


def locate_places_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clean coordinates of every known place; raw and clean keyed JSON and the coverage counts are written."""
    loc = _location(spark, data_dir)
    out = scratch_path(spark, "locate")
    docs.sink_keyed_json(loc.raw, f"{out}/raw")
    docs.sink_keyed_json(loc.clean.select("location_id", "address", "name", "lat", "lon"), f"{out}/clean")
    loc.coverage.coalesce(1).write.json(f"{out}/coverage")
    return loc.combined()


def outside_box_places_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose looked-up point lies outside the city box."""
    return outside_box_places(_location(spark, data_dir).combined(), _box())


def upsert_place_coordinates_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the locating run's found coordinates into the place table at ``table``, never erasing known ones.

    A table that does not exist yet starts with the known places; by default it is a new one.
    """
    places = VersionedTable(spark, table or scratch_path(spark, "places"))
    if places.read() is None:
        places.update(lambda _: tables.known_places(spark, data_dir))
    return places.update(lambda current: upsert_place_coordinates(current, _location(spark, data_dir).raw))


def impute_missing_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean coordinates with estimates for places the gazetteer never found.

    Points that were moved onto the city's border teach nothing about their street.
    """
    return impute_missing_coordinates(_location(spark, data_dir).combined(), trusted=_box().contains("raw_lat", "raw_lon"))


def tabulate_and_locate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capital's tabulated places located against the gazetteer in one job."""
    tab = _tabulation(spark, data_dir)
    places = initial_locations(tab.places)
    loc = locate(places, tables.gazetteer(spark, data_dir), _box())
    out = scratch_path(spark, "map-places")
    docs.sink_keyed_json(places, f"{out}/initial")
    docs.sink_keyed_json(loc.raw, f"{out}/raw")
    docs.sink_keyed_json(loc.clean.select("location_id", "address", "name", "lat", "lon"), f"{out}/clean")
    return loc.combined()


def candidate_map_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's per-place results with the places' clean coordinates."""
    tab = _tabulation(spark, data_dir)
    loc = locate(initial_locations(tab.places), tables.gazetteer(spark, data_dir), _box())
    points = loc.clean.select("location_id", "lat", "lon")
    facts = tab.facts.where(F.col("location_id").isNotNull())
    return facts.join(points, on="location_id", how="left").select(
        "sq_candidato", "location_id", "votes", "proportion", "lat", "lon"
    )


def map_tiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capital's valid votes per candidate and map tile, at zoom levels 9 to 15.

    A place's votes lie at its looked-up point, moved into the city's box but not spread.
    """
    tally = materialize(T.tally_votes(_hot_votes(spark, data_dir)), "tally")
    places = T.distinct_locations(tally).select(F.col("place_key").alias("location_id"), F.col("display").alias("address"))
    gazetteer = tables.gazetteer(spark, data_dir)
    points = clamp_to_bounds(geocode_retry(geocode_lookup(places, gazetteer), gazetteer), _box())
    valid = tally.where("_valid_rows > 0").select("sq_candidato", "place_key", F.coalesce("_valid_votes", F.lit(0)).alias("votes"))
    return map_tiles(valid.join(points, F.col("place_key") == F.col("location_id")))


def locate_two_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known places located among the gazetteer's exact entries first, then among its approximate ones."""
    gazetteer = tables.gazetteer(spark, data_dir)
    exact = F.col("match_kind") == "exato"
    return locate_two_sources(tables.known_places(spark, data_dir), gazetteer.where(exact), gazetteer.where(~exact), _box())


def locate_by_house_number_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending places put on their street between the surveyed buildings next to their house number."""
    pending = filter_pending(tables.known_places(spark, data_dir))
    return locate_by_house_number(pending, tables.city_buildings(spark, data_dir), _box())


def nearest_polling_place_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest located polling place of every surveyed building in the city's box."""
    box = _box()
    places = _location(spark, data_dir).raw.where(box.contains("lat", "lon"))
    return nearest_places(tables.city_buildings(spark, data_dir).where(box.contains("lat", "lon")), places)


def race_decided_at_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each past mayoral race was decided on election night."""
    return race_decided_at(tables.count_feed(spark, data_dir))


# ---------------------------------------------------------------- data quality


def registry_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate ids whose registry records disagree."""
    return registry_conflicts(tables.candidacies(spark, data_dir))


def unregistered_ballots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate ids with votes and no registry record in their municipality."""
    return unregistered_ballots(tables.section_votes(spark, data_dir), tables.candidacies(spark, data_dir))


def unknown_party_prefixes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballot prefixes that are not on the national party list."""
    return unknown_party_prefixes(tables.section_votes(spark, data_dir), tables.party_list(spark, data_dir))


def party_registry_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry party tuples that disagree with the national party list."""
    return party_registry_mismatch(tables.candidacies(spark, data_dir), tables.party_list(spark, data_dir))


def address_spelling_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose address is typed in several equivalent ways."""
    return address_spelling_variants(tables.section_votes(spark, data_dir))


def location_key_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place keys of the capital built from different (name, address) pairs."""
    return location_key_collisions(_hot_votes(spark, data_dir))


def duplicate_return_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and corrected keys among the section returns, per municipality."""
    return duplicate_return_rows(tables.section_votes(spark, data_dir))


def validate_vote_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote rows set aside before tabulation, with the first failed check.

    Two tables are written: the accepted rows, unchanged, and the quarantine that is returned.
    """
    accepted, rejected = split_vote_returns(tables.section_votes(spark, data_dir))
    accepted.write.parquet(scratch_path(spark, "accepted"))
    rejected = rejected.select(
        "dt_carga", "cd_municipio", "nr_zona", "nr_secao", "ds_cargo", "nr_votavel", "sq_candidato", "qt_votos", "reason"
    )
    out = scratch_path(spark, "quarantine")
    rejected.write.parquet(out)
    return spark.read.parquet(out)


def upsert_section_returns_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the returns into the keyed results table at ``table``: one current row per section, office and ballot.

    By default the table is a new one. Only municipalities with a return in the batch are written anew.
    """
    returns = tables.section_votes(spark, data_dir)
    results = PartedTable(spark, table or scratch_path(spark, "returns"), T.MUNICIPALITY)
    results.update(returns, upsert_returns, ranged=True)
    merged = results.read()
    return (latest_returns(returns) if merged is None else merged).select(*RETURN_KEY, "dt_carga", "qt_votos", "sq_candidato", "nm_local_votacao", "ds_local_votacao_endereco")


def council_seats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine council seats of each municipality and who won them."""
    return council_seats(latest_returns(tables.section_votes(spark, data_dir), COUNTED), tables.candidacies(spark, data_dir))


def unusual_sections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each section's mayoral result departs from the rest of its zone."""
    return unusual_sections(latest_returns(tables.section_votes(spark, data_dir), COUNTED))


def section_result_sheet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each section's result sheet: totals per office and the ordered ballot counts."""
    return section_result_sheets_from_returns(tables.section_votes(spark, data_dir))


# ---------------------------------------------------------------- result reports


def party_totals_by_place_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes of each party label at each place of the capital, with its share."""
    return party_totals_by_place(_tabulation(spark, data_dir).facts)


def party_totals_by_municipality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per municipality, round, office and party number."""
    return party_totals_by_municipality(tables.section_votes(spark, data_dir))


def place_winners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading candidate and margin at each place and office of the capital (round 1)."""
    return place_winners(_hot_votes(spark, data_dir))


def candidate_top_places_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's three places with the highest share."""
    return candidate_top_places(_tabulation(spark, data_dir).facts)


def invalid_vote_rate_by_place_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank and spoiled share of all votes per place and office of the capital."""
    return invalid_vote_rate_by_place(_hot_votes(spark, data_dir))


def candidate_vote_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How concentrated each candidate's votes are across the capital's places."""
    return candidate_vote_concentration(T.tally_votes(_hot_votes(spark, data_dir)))


def round_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mayoral finalists' votes per place in rounds 1 and 2."""
    return round_comparison(tables.section_votes(spark, data_dir))


def office_totals_by_municipality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes, sections, places and candidates per municipality, round and office."""
    return office_totals_by_municipality(tables.section_votes(spark, data_dir))


def top_candidates_by_municipality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most voted council candidates of each municipality."""
    return top_candidates_by_municipality(tables.section_votes(spark, data_dir), tables.candidacies(spark, data_dir))


# ---------------------------------------------------------------- estimates


def approx_places_per_candidate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of places that gave each candidate votes, per municipality."""
    return approx_places_per_candidate(tables.section_votes(spark, data_dir))


def approx_share_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of each candidate's per-place share."""
    return approx_share_quantiles(_tabulation(spark, data_dir).facts)


def approx_heavy_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate ids with at least 1% of all non-blank votes."""
    return heavy_candidates(tables.section_votes(spark, data_dir))


def sampled_place_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipal valid-vote totals estimated from a 10% seeded sample of sections."""
    return sampled_place_totals(tables.section_votes(spark, data_dir), fraction=0.1, seed=11)


def projected_final_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final shares of the latest election in the count feed, projected from what its first half hour brought.

    The two elections before it teach how sections differ and how long that lasts.
    """
    counts = tables.count_feed(spark, data_dir)
    nights = counts.groupBy("election_year").agg(F.min("received_at").alias("start")).orderBy(F.desc("election_year")).limit(3).collect()
    if len(nights) < 3:
        raise ValueError("a projection needs the counts of three elections")
    (year, start), (last, _), (before, _) = nights
    return project_counts(counts, year, start + datetime.timedelta(minutes=30), (before, last))


def projected_runoff_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runoff mayoral shares projected from the returns of the first hour, weighted by round-1 zone sizes."""
    votes = tables.section_votes(spark, data_dir)
    start = first_return_time(votes)
    if start is None:
        cutoff = datetime.datetime(1970, 1, 1)
    else:
        cutoff = start + datetime.timedelta(hours=1)
    return projected_final_share(votes, cutoff)


def candidate_swing_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runoff finalists' share of each zone's valid mayoral vote in both rounds, and the swing."""
    return candidate_swing_by_zone(tables.section_votes(spark, data_dir))
