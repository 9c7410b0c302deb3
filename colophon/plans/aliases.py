"""Author entity resolution: map each name variant to a canonical name using alias claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, min_by, struct

from colophon.operators.components import connected_components
from colophon.operators.counting import count_by
from colophon.operators.ordering import with_ordered_ids
from colophon.operators.skew import lookup_join_endpoints, lookup_join
from colophon.plans.papers import PAPER_KEY, explode_authorships, read_papers
from colophon.sources.catalog import Source, read_table
from colophon.sources.output import Destination, Output
from colophon.sources.scratch import frees_scratch, materialize


def cluster_aliases(claims: DataFrame) -> DataFrame:
    """Assign a `person` cluster id to each `author` that a claim links to another name."""
    endpoint_cols = ["author", "same_as"]
    edges = (
        claims.filter(col("author") != col("same_as")).select(*endpoint_cols).distinct()
    )
    names = edges.select(explode(array(*endpoint_cols)).alias("author")).distinct()
    vertices = with_ordered_ids(names, "author")
    id_edges = lookup_join_endpoints(edges, endpoint_cols, vertices, "author").select(
        "author_id", "same_as_id"
    )
    components = connected_components(id_edges).toDF("id", "person")
    return materialize(vertices.join(components, "id").drop("id"))


def resolve_author_aliases(papers: DataFrame, claims: DataFrame) -> DataFrame:
    """Map each name to its `canonical` name, with paper counts for the name and the person.

    The canonical name is the variant with the most papers, the smallest on ties. A paper that
    lists two variants of one person's name counts once for that person.
    """
    authorships = explode_authorships(papers).select(*PAPER_KEY, "author")
    clusters = cluster_aliases(claims)
    names = materialize(
        count_by(authorships, ["author"], "n_papers").join(clusters, "author", "left")
    )
    matched = names.filter(col("person").isNotNull())

    most_frequent_name = min_by("author", struct(-col("n_papers"), "author"))
    canonical = materialize(
        matched.groupBy("person").agg(most_frequent_name.alias("canonical"))
    )
    person_papers = (
        lookup_join(authorships, clusters, ["author"]).drop("author").distinct()
    )

    # Spark prunes this outer join and its aggregation if the caller only selects the names.
    person_totals = count_by(person_papers, ["person"], "person_papers")
    resolved = lookup_join(matched, canonical, ["person"]).join(
        person_totals, "person", "left"
    )
    unmatched = names.filter(col("person").isNull())
    return resolved.select("author", "canonical", "n_papers", "person_papers").union(
        unmatched.select("author", "author", "n_papers", "n_papers")
    )


@frees_scratch
def run_resolve_author_aliases(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Resolve names linked by alias claims to canonical names, and write the mapping."""
    table = Output(spark, output, source).table("canonical_names")
    claims = read_table(spark, source, "author_aliases")
    return table.publish(resolve_author_aliases(read_papers(spark, source), claims))
