"""From stored crawl pages to posting records.

Listing pages yield posting links; detail pages yield a main text, labelled
fields and skills.  HTML is parsed once, inside the scan's tasks, and only
the small parsed columns travel through shuffles: the raw pages are never
repartitioned.

Order inside a crawl run (pages by ``page_no`` then ``page_id``, anchors in
document order) is carried as explicit columns, so "first" and "in discovery
order" are aggregates and windows over bounded groups, never a sort of a
whole run into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions import html as page_html
from hirelake.functions.rules import (city_class, company_size_class, employment_class,
                                      position_category_class, skill_tags)
from hirelake.functions.text import WS_CLASS, strip_ws

SITE_ROOT = "https://jobs.example.com"
POSTING_HREF = r"(?U)/archives/\d"
TITLE_SEPARATOR = "｜"
MIN_TITLE_LENGTH = 5
CITY_TEXT_PREFIX = 500

# Labelled fields: output column and its labels, tried in order.  A label
# matches when followed by optional white space, a colon (ASCII or
# full-width), optional white space and the rest of a line.
FIELD_LABELS = [
    ("employment_field", ["근무형태", "고용형태"]),
    ("location", ["근무지역", rf"근무{WS_CLASS}*위치", "주소"]),
    ("duration", ["근무기간", "계약기간"]),
    ("salary", ["급여", "연봉", "월급"]),
]
MIN_FIELD_LENGTH = 4
MAX_FIELD_LENGTH = 120


def ok_pages(pages: DataFrame) -> DataFrame:
    """Fetches that returned a page: HTTP 200 with a body column present."""
    return pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())


def resolve_url(href, base: str = SITE_ROOT):
    """Absolute URL of an href: ``http...`` kept, ``//host`` takes https, paths join the root."""
    h = F.col(href) if isinstance(href, str) else href
    return (F.when(h.startswith("http"), h)
             .when(h.startswith("//"), F.concat(F.lit("https:"), h))
             .when(h.startswith("/"), F.concat(F.lit(base), h))
             .otherwise(F.concat(F.lit(base + "/"), h)))


def posting_anchors(listing_page: DataFrame, href_pattern: str = POSTING_HREF,
                    base: str = SITE_ROOT, drop_fragment: bool = False) -> DataFrame:
    """Every posting anchor of the fetched listing pages, with its outcome.

    Outcomes: ``bad_title`` (shorter than 5 characters or no ｜), else
    ``repeat_url`` when an earlier good anchor of the run has the same URL,
    else ``kept``.  A rejected anchor does not claim its URL.  Fragments
    (``#comment-3``) are kept and make distinct URLs unless ``drop_fragment``.
    """
    pages = ok_pages(listing_page)
    a = page_html.explode_anchors(pages, ["page_id", "run_id", "page_no"])
    a = a.filter(F.col("href").rlike(href_pattern))
    title = F.col("title")
    good = (F.length(title) >= MIN_TITLE_LENGTH) & title.contains(TITLE_SEPARATOR)
    parts = F.split(title, TITLE_SEPARATOR, 2)
    url = resolve_url("href", base)
    if drop_fragment:
        url = F.substring_index(url, "#", 1)
    a = a.select("run_id", "page_no", "page_id", "anchor_pos", url.alias("url"),
                 good.alias("good"),
                 F.when(good, strip_ws(parts[0])).alias("company"),
                 F.when(good, strip_ws(parts[1])).alias("position"))
    order = Window.partitionBy("run_id", "url", "good").orderBy("page_no", "page_id", "anchor_pos")
    first = F.row_number().over(order) == 1
    outcome = (F.when(~F.col("good"), F.lit("bad_title"))
                .when(first, F.lit("kept")).otherwise(F.lit("repeat_url")))
    return a.withColumn("outcome", outcome)


def link_rejections(anchors: DataFrame) -> DataFrame:
    """Anchors per run and outcome."""
    return (anchors.groupBy("run_id", "outcome").agg(F.count(F.lit(1)).alias("anchors"))
                   .orderBy("run_id", "outcome"))


def kept_links(anchors: DataFrame) -> DataFrame:
    """One row per (run, url): its first good anchor, in no order."""
    return anchors.filter(F.col("outcome") == "kept").select("run_id", "url", "company", "position")


def posting_links(anchors: DataFrame) -> DataFrame:
    """``kept_links`` numbered in discovery order.

    The links of a page travel as one array.  A running sum over the pages of a run
    gives the number of links before each page, and a link's place in the array the rest.
    """
    kept = anchors.filter(F.col("outcome") == "kept")
    per_page = kept.groupBy("run_id", "page_no", "page_id").agg(
        F.array_sort(F.collect_list(F.struct("anchor_pos", "url", "company", "position"))).alias("links"))
    before = (Window.partitionBy("run_id").orderBy("page_no", "page_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_page.withColumn("offset", F.coalesce(F.sum(F.size("links")).over(before), F.lit(0)))
    return (offsets.select("run_id", "offset", F.posexplode("links").alias("place", "link"))
            .select("run_id", (F.col("offset") + F.col("place") + 1).cast("int").alias("link_order"),
                    "link.url", "link.company", "link.position"))


def run_times(listing_page: DataFrame) -> DataFrame:
    """A run's time: the earliest fetch of any of its listing pages."""
    return listing_page.groupBy("run_id").agg(F.min("fetched_at").alias("run_at"))


def posting_lifecycle(links: DataFrame, runs: DataFrame) -> DataFrame:
    """Per url: first and last listing run (by run time, then id) and runs listing it."""
    timed = links.select("run_id", "url").join(runs, "run_id")
    g = timed.groupBy("url").agg(
        F.min(F.struct("run_at", "run_id")).alias("f"),
        F.max(F.struct("run_at", "run_id")).alias("l"),
        F.count_distinct("run_id").alias("runs_listed"))
    return g.select("url", F.col("f.run_id").alias("first_run_id"),
                    F.col("l.run_id").alias("last_run_id"), F.col("f.run_at").alias("first_seen"),
                    F.col("l.run_at").alias("last_seen"), "runs_listed")


def new_postings_per_run(links: DataFrame, runs: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Per run: links listed and links no earlier run had listed."""
    listed = links.groupBy("run_id").agg(F.count(F.lit(1)).alias("links"))
    fresh = (lifecycle.groupBy(F.col("first_run_id").alias("run_id"))
                      .agg(F.count(F.lit(1)).alias("new_links")))
    return (runs.join(listed, "run_id", "left").join(fresh, "run_id", "left")
                .select("run_id", F.col("run_at").alias("run_started_at"),
                        F.coalesce("links", F.lit(0)).alias("links"),
                        F.coalesce("new_links", F.lit(0)).alias("new_links"))
                .orderBy("run_started_at", "run_id"))


def fragment_duplicates(links: DataFrame) -> DataFrame:
    """Links of one run that are the same posting once the fragment is removed."""
    based = links.select("run_id", "url", F.substring_index("url", "#", 1).alias("base_url"))
    g = based.groupBy("run_id", "base_url").agg(
        F.count_distinct("url").alias("url_count"),
        F.array_sort(F.collect_set("url")).alias("urls"))
    return g.filter(F.col("url_count") >= 2).orderBy("run_id", "base_url")


def unfetched_links(links: DataFrame, detail_page: DataFrame) -> DataFrame:
    """Links with no successful fetch of the same run and url: the re-fetch queue."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    tries = detail_page.select("run_id", "url", "fetch_id", "http_status", ok.alias("ok"))
    g = tries.groupBy("run_id", "url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("http_status", "fetch_id").alias("last_status"),
        F.max(F.col("ok").cast("int")).alias("any_ok"))
    j = links.join(g, ["run_id", "url"], "left")
    return (j.filter(F.coalesce(F.col("any_ok"), F.lit(0)) == 0)
             .select("run_id", "url", "company", "position",
                     F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status")
             .orderBy("run_id", "url"))


def main_texts(detail_page: DataFrame, class_pattern: str = page_html.CONTENT_CLASS_PATTERN,
               keep: tuple[str, ...] = ("fetch_id", "url")) -> DataFrame:
    """Main text of every successful fetch."""
    text = page_html.main_text_udf(class_pattern)(F.col("html"))
    return ok_pages(detail_page).select(*keep, text.alias("main_text"))


def field_value(text, labels: list[str]):
    """First accepted value among the labels: stripped, longer than 3, cut to 120."""
    t = F.col(text) if isinstance(text, str) else text
    value = F.lit(None).cast("string")
    for label in reversed(labels):
        pattern = rf"{label}{WS_CLASS}*[:：]{WS_CLASS}*([^\n]+)"
        cand = strip_ws(F.regexp_extract(t, pattern, 1))
        value = F.when(F.length(cand) >= MIN_FIELD_LENGTH,
                       F.substring(cand, 1, MAX_FIELD_LENGTH)).otherwise(value)
    return value


def labelled_fields(df: DataFrame, text: str = "main_text", specs=None) -> DataFrame:
    """Add the employment, location, duration and salary fields found by label."""
    specs = specs or FIELD_LABELS
    return df.withColumns({name: field_value(text, labels) for name, labels in specs})


def with_skills(df: DataFrame, text: str = "main_text") -> DataFrame:
    tags = skill_tags(text)
    return df.withColumns({"skills": tags, "skill_count": F.size(tags)})


def parsed_details(detail_page: DataFrame) -> DataFrame:
    """Per successful fetch: fields, skills and the text the city rule falls back to.

    All of it is computed in the task that parsed the page, so the main text
    (which can be long) is dropped before any shuffle.
    """
    texts = main_texts(detail_page, keep=("fetch_id", "run_id", "url"))
    parsed = with_skills(labelled_fields(texts))
    return parsed.withColumn("text_head", F.substring("main_text", 1, CITY_TEXT_PREFIX)) \
                 .drop("main_text")


def build_postings(links: DataFrame, detail_page: DataFrame) -> DataFrame:
    """Flat posting records: each link paired with its newest successful fetch in the run.

    Unpaired links keep company, position and url, an empty skill list and
    skill count 0; every classified column stays NULL for them.
    """
    parsed = parsed_details(detail_page)
    best = parsed.groupBy("run_id", "url").agg(
        F.max_by(F.struct(*[c for c in parsed.columns if c not in ("run_id", "url")]),
                 "fetch_id").alias("d"))
    j = links.join(best, ["run_id", "url"], "left")
    d = F.col("d")
    paired = d.isNotNull()
    emp_text = F.coalesce(d["employment_field"], F.col("position"))
    city_text = F.coalesce(d["location"], d["text_head"])
    return j.select(
        "run_id", "url", "company", "position",
        F.when(paired, employment_class(emp_text)).alias("employment_type"),
        d["location"].alias("location"),
        F.when(paired, city_class(city_text)).alias("city"),
        d["duration"].alias("duration"), d["salary"].alias("salary"),
        F.coalesce(d["skills"], F.array().cast("array<string>")).alias("skills"),
        F.coalesce(d["skill_count"], F.lit(0)).alias("skill_count"),
        F.when(paired, company_size_class("company")).alias("company_size"),
        F.when(paired, position_category_class("position")).alias("position_category"))
