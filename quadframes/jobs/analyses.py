"""Jobs that join, filter, aggregate and sort multiple patterns across all graphs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframes.functions.literals import finite_or_null, instant, number
from quadframes.functions.ordering import term_sort_keys, text_sort_keys
from quadframes.functions.terms import is_literal, object_term
from quadframes.jobs import names
from quadframes.operators import solutions
from quadframes.operators.joins import exists, join_patterns, minus, optional, union
from quadframes.operators.paths import find_directed_triangles
from quadframes.operators.patterns import match, match_links
from quadframes.operators.solutions import Descending, aggregate, extend, filter_values
from quadframes.operators.statements import triples
from quadframes.sources.tables import Tables, read_table
from quadframes.sources.versions import publish_table


def _variable_text(variable: str, alias: str | None = None) -> Column:
    return F.col(variable)["text"].alias(alias or variable)


def _datatype(variable: str) -> Column:
    return F.col(variable)["dt"].alias(f"{variable}_dt")


def filter_by_value(
    spark: SparkSession,
    tables: Tables,
    *,
    at_least: float = 20,
    below: float = 100,
    since: str = "2020-01-01T00:00:00Z",
) -> DataFrame:
    """Find recent works in a price range, regardless of lexical form, datatype or UTC offset."""
    quads = read_table(spark, tables, "quads")
    price = F.col("price")
    published = F.col("published")
    prices = extend(
        match(quads, "?work", names.PRICE, "?amount"), price=number(F.col("amount"))
    )
    dates = extend(
        match(quads, "?work", names.PUBLISHED, "?date"),
        published=instant(F.col("date")),
    )
    matching_works = join_patterns(
        filter_values(prices, (price >= at_least) & (price < below)),
        filter_values(dates, published >= F.lit(since).cast("timestamp")),
    )
    return matching_works.select(
        "work",
        _variable_text("amount", "price_text"),
        F.col("amount.dt").alias("price_dt"),
        _variable_text("date", "published_text"),
        "price",
        "published",
    )


def extend_computed_value(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each organisation's budget per employee, or null if it cannot be computed."""
    quads = read_table(spark, tables, "quads")
    joined = join_patterns(
        match(quads, "?org", names.BUDGET, "?budget"),
        match(quads, "?org", names.STAFF, "?staff"),
    )
    parsed = extend(joined, money=number(F.col("budget")), heads=number(F.col("staff")))
    result = extend(parsed, per_head=finite_or_null(F.try_divide("money", "heads")))
    return result.select(
        "org", _variable_text("budget"), _variable_text("staff"), "per_head"
    )


def join_star(spark: SparkSession, tables: Tables) -> DataFrame:
    """Join each person's name, age, employer and place of residence."""
    quads = read_table(spark, tables, "quads")
    attributes = join_patterns(
        match(quads, "?person", names.NAME, "?name"),
        match(quads, "?person", names.AGE, "?age"),
    )
    relations = join_patterns(
        match_links(quads, "?person", names.EMPLOYER, "?org"),
        match_links(quads, "?person", names.LIVES_IN, "?place"),
    )
    joined = join_patterns(attributes, relations)
    return joined.select(
        "person",
        _variable_text("name"),
        _variable_text("age"),
        _datatype("age"),
        "org",
        "place",
    )


def join_chain(spark: SparkSession, tables: Tables) -> DataFrame:
    """Join catalogues to works, their creators, and the creators' employers and work locations."""
    quads = read_table(spark, tables, "quads")
    return join_patterns(
        match_links(quads, "?catalog", names.LISTS, "?work"),
        match_links(quads, "?work", names.CREATOR, "?person"),
        match_links(quads, "?person", names.EMPLOYER, "?org"),
        match_links(quads, "?org", names.BASED_IN, "?place"),
    )


def join_cycle(
    spark: SparkSession, tables: Tables, *, predicate: str = names.LIKES
) -> DataFrame:
    """Find directed triangles of resources linked by the given predicate."""
    return find_directed_triangles(
        match_links(read_table(spark, tables, "quads"), "?a", predicate, "?b")
    )


def optional_with_condition(
    spark: SparkSession, tables: Tables, *, below: float = 50
) -> DataFrame:
    """Left join works and their creators to prices below a threshold, keeping unmatched works."""
    quads = read_table(spark, tables, "quads")
    prices = match(quads, "?work", names.PRICE, "?price")
    joined = optional(
        match_links(quads, "?work", names.CREATOR, "?creator"),
        filter_values(prices, number(F.col("price")) < below),
    )
    return joined.select("work", "creator", _variable_text("price"), _datatype("price"))


def join_on_unbound(spark: SparkSession, tables: Tables) -> DataFrame:
    """Join people to their employers on place, where an unbound place matches any value."""
    quads = read_table(spark, tables, "quads")
    people = optional(
        match_links(quads, "?person", names.EMPLOYER, "?org"),
        match_links(quads, "?person", names.LIVES_IN, "?place"),
    )
    orgs = optional(
        solutions.distinct(
            match(quads, "?org", names.NAME, "?name", distinct=False), "org"
        ),
        match_links(quads, "?org", names.BASED_IN, "?place"),
    )
    has_place = F.col("place").isNotNull()
    left = F.col("_left")
    right = F.col("_right")
    joined = join_patterns(
        people.withColumn("_left", has_place), orgs.withColumn("_right", has_place)
    )
    bound_by = F.when(left & right, "both").when(left, "left").when(right, "right")
    return joined.select(
        "person", "org", "place", bound_by.otherwise("neither").alias("bound_by")
    )


def exists_and_not_exists(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the employed creators who have no email address."""
    quads = read_table(spark, tables, "quads")
    employees = match_links(quads, "?person", names.EMPLOYER, "?org")
    works = match_links(quads, "?work", names.CREATOR, "?person", distinct=False)
    emails = match(quads, "?person", names.EMAIL, "?email", distinct=False)
    return exists(exists(employees, works), emails, negate=True)


def union_patterns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Union each person's home locations, email addresses and employer locations."""
    quads = read_table(spark, tables, "quads")
    workplaces = join_patterns(
        match_links(quads, "?x", names.EMPLOYER, "?org"),
        match_links(quads, "?org", names.BASED_IN, "?place"),
    )
    residences = match_links(quads, "?x", names.LIVES_IN, "?place")
    emails = match(quads, "?x", names.EMAIL, "?email")
    return union(residences, emails, workplaces).select(
        "x", "place", _variable_text("email")
    )


def minus_patterns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find unreciprocated likes from people without a mentor."""
    quads = read_table(spark, tables, "quads")
    remaining = match_links(quads, "?a", names.LIKES, "?b")
    for pattern in (
        ("?b", names.LIKES, "?a"),
        ("?a", names.MENTOR, "?m"),
        ("?x", names.CITES, "?y"),
    ):
        remaining = minus(remaining, match_links(quads, *pattern, distinct=False))
    return remaining


def aggregate_by_group(
    spark: SparkSession, tables: Tables, *, min_works: int = 2
) -> DataFrame:
    """Compute price statistics for each creator with at least ``min_works`` priced works."""
    quads = read_table(spark, tables, "quads")
    prices = extend(
        match(quads, "?work", names.PRICE, "?price"), value=number(F.col("price"))
    )
    per_work = aggregate(
        prices,
        ["work"],
        prices=F.count("*"),
        numbers=F.count("value"),
        total=F.sum("value"),
        lowest=F.min("value"),
        highest=F.max("value"),
    )
    per_creator = aggregate(
        join_patterns(match_links(quads, "?work", names.CREATOR, "?creator"), per_work),
        ["creator"],
        works=F.count("*"),
        prices=F.sum("prices"),
        numbers=F.sum("numbers"),
        total=F.sum("total"),
        mean=F.try_divide(F.sum("total"), F.sum("numbers")),
        lowest=F.min("lowest"),
        highest=F.max("highest"),
    )
    return filter_values(per_creator, F.col("works") >= min_works)


def concat_by_group(
    spark: SparkSession, tables: Tables, *, separator: str = "; "
) -> DataFrame:
    """Count each organisation's named employees and concatenate their names."""
    quads = read_table(spark, tables, "quads")
    employees = match_links(quads, "?person", names.EMPLOYER, "?org")
    person_names = filter_values(
        match(quads, "?person", names.NAME, "?name"), is_literal(F.col("name"))
    )
    counts = (
        exists(employees, person_names).groupBy("org").agg(F.count("*").alias("people"))
    )
    joined = join_patterns(employees, person_names)
    names_by_org = solutions.group_concat(
        joined, ["org"], F.col("name.text"), separator, "names"
    )
    return counts.join(names_by_org, "org")


def order_all_terms(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Publish all triples sorted by object with row numbers. File names follow the sort order."""
    all_triples = triples(read_table(spark, tables, "quads"))
    ordered = solutions.order_by(
        all_triples, [*term_sort_keys(object_term()), F.col("s"), F.col("p")]
    )
    return publish_table(output, "ordered", ordered)


def order_and_page(
    spark: SparkSession, tables: Tables, *, limit: int = 100, offset: int = 10
) -> DataFrame:
    """Return one page of people, sorted by age descending, then by email with nulls first."""
    quads = read_table(spark, tables, "quads")
    ages = extend(
        match(quads, "?person", names.AGE, "?stated"), age=number(F.col("stated"))
    )
    people = optional(
        filter_values(ages, F.col("age").isNotNull()).drop("stated"),
        match(quads, "?person", names.EMAIL, "?email"),
    )
    sort_keys = [
        Descending(F.col("age") + 0.0),
        *text_sort_keys(F.col("email")),
        F.col("person"),
    ]
    page = solutions.order_by(people, sort_keys, limit, offset)
    return page.select("position", "person", "age", _variable_text("email"))


def top_per_group(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the most liked people in each organisation, including ties."""
    quads = read_table(spark, tables, "quads")
    likes = match_links(quads, "?fan", names.LIKES, "?person")
    like_counts = join_patterns(
        match_links(quads, "?person", names.EMPLOYER, "?org"),
        aggregate(likes, ["person"], likes=F.count("*")),
    )
    return solutions.top_ranked_per_group(like_counts, ["org"], "likes").select(
        "org", "person", "likes"
    )
