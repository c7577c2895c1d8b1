"""Entry points of every query: ``job(spark, store) -> DataFrame``.

``store`` is a folder of Parquet tables (``visit_actions``, ``visit_log_lines``, ``clean_log_lines``,
``log_files``, ``page_paths``). Each job reads what it needs and returns the
lazy result; nothing is collected. Jobs that write tables put them in a fresh
folder under the session's shared checkpoint folder and return the table as
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.operators import actions as act
from visitflow.operators import (
    anomalies, approx, attribution, baskets, categories, journeys, paths, products, quality, sequence, sessions, users)
from visitflow.plans import reports
from visitflow.session import new_work_dir
from visitflow.sources import ingest, recovery, sinks
from visitflow.sources.logparse import parse_log_lines, validation_summary
from visitflow.sources.tables import (
    read_clean_lines,
    read_log_files,
    read_log_lines,
    read_page_paths,
    read_visit_actions,
)


def _actions(spark: SparkSession, store: str) -> DataFrame:
    return read_visit_actions(spark, store)


# --- the three core reports ----------------------------------------------------

def top_categories(spark: SparkSession, store: str) -> DataFrame:
    """Top 10 categories by clicks, then orders, then pays."""
    return categories.top_categories(_actions(spark, store), 10)


def top_category_sessions(spark: SparkSession, store: str) -> DataFrame:
    """Top 10 sessions by clicks in each of the top 10 categories."""
    return sessions.top_category_sessions(_actions(spark, store), 10, 10)


def category_session_lists(spark: SparkSession, store: str) -> DataFrame:
    """Each top-10 category with its ranked top sessions as one list."""
    return sessions.category_session_lists(_actions(spark, store), 10, 10)


def page_conversion(spark: SparkSession, store: str) -> DataFrame:
    """Conversion of each step of the path 1..7."""
    return paths.page_conversion(_actions(spark, store), paths.DEFAULT_PATH)


# --- row-level steps -----------------------------------------------------------

def decode_sentinels(spark: SparkSession, store: str) -> DataFrame:
    """The action log with absence markers turned into NULLs."""
    return act.decode_sentinels(_actions(spark, store))


def classify_actions(spark: SparkSession, store: str) -> DataFrame:
    """Kind of every action: click, order, pay or other."""
    return act.classify_actions(_actions(spark, store))


def explode_category_actions(spark: SparkSession, store: str) -> DataFrame:
    """One row per category item an action touches, with its kind."""
    return act.explode_category_actions(_actions(spark, store))


def dedupe_actions(spark: SparkSession, store: str) -> DataFrame:
    """The action log with re-delivered copies removed."""
    return act.dedupe_actions(_actions(spark, store))


def clicks_in_categories(spark: SparkSession, store: str) -> DataFrame:
    """Click rows on the top-10 categories."""
    actions = _actions(spark, store)
    return act.clicks_in_categories(actions, categories.top_categories(actions, 10), bounded=True)


# --- category metrics ------------------------------------------------------------

def category_action_counts(spark: SparkSession, store: str) -> DataFrame:
    """Action counts per category and kind."""
    return categories.category_action_counts(_actions(spark, store))


def category_metrics(spark: SparkSession, store: str) -> DataFrame:
    """Click, order and pay counts per category."""
    return categories.category_metrics(_actions(spark, store))


def category_metrics_by_day(spark: SparkSession, store: str) -> DataFrame:
    """Click, order and pay counts per category and filed date."""
    return categories.category_metrics_by_day(_actions(spark, store))


def top_categories_by_day(spark: SparkSession, store: str) -> DataFrame:
    """Top 10 categories of each date."""
    return categories.top_categories_by_day(_actions(spark, store), 10)


def top_categories_by_city(spark: SparkSession, store: str) -> DataFrame:
    """Top 10 categories of each city."""
    return categories.top_categories_by_city(_actions(spark, store), 10)


def category_rank_changes(spark: SparkSession, store: str) -> DataFrame:
    """Daily top-10 categories with their rank change against the day before."""
    return categories.category_rank_changes(_actions(spark, store), 10)


def category_conversion_ratios(spark: SparkSession, store: str) -> DataFrame:
    """Orders and pays per click, pays per order, per category."""
    return categories.category_conversion_ratios(_actions(spark, store))


def distinct_sessions_per_category(spark: SparkSession, store: str) -> DataFrame:
    """Distinct sessions per category, overall and per kind."""
    return categories.distinct_sessions_per_category(_actions(spark, store))


def category_funnel(spark: SparkSession, store: str) -> DataFrame:
    """Sessions that clicked, then ordered, then paid for each category."""
    return categories.category_funnel(_actions(spark, store))


def malformed_category_items(spark: SparkSession, store: str) -> DataFrame:
    """Category items that are not plain ids, with counts."""
    return categories.malformed_category_items(_actions(spark, store))


# --- products ----------------------------------------------------------------------

def product_metrics(spark: SparkSession, store: str) -> DataFrame:
    """Click, order and pay counts per product."""
    return products.product_metrics(_actions(spark, store))


def top_products(spark: SparkSession, store: str) -> DataFrame:
    """Top 10 products by clicks, then orders, then pays."""
    return products.top_products(_actions(spark, store), 10)


def top_clicked_products_per_category(spark: SparkSession, store: str) -> DataFrame:
    """The 5 most clicked products of every clicked category."""
    return products.top_clicked_products_per_category(_actions(spark, store), 5)


# --- sessions ----------------------------------------------------------------------

def category_session_clicks(spark: SparkSession, store: str) -> DataFrame:
    """Clicks per category and session."""
    return sessions.category_session_clicks(_actions(spark, store))


def top_sessions_per_category(spark: SparkSession, store: str) -> DataFrame:
    """Top 10 sessions by clicks of every clicked category."""
    return sessions.top_sessions_per_category(_actions(spark, store), 10)


def top_sessions_of_category(spark: SparkSession, store: str) -> DataFrame:
    """Top sessions of the most clicked category (chosen by the data, not a constant)."""
    actions = _actions(spark, store)
    return sessions.top_sessions_of_category(actions, sessions.most_clicked_category(actions), 10)


def top_users_per_category(spark: SparkSession, store: str) -> DataFrame:
    """Top 10 users by clicks in each of the top 10 categories."""
    return sessions.top_users_per_category(_actions(spark, store), 10, 10)


def session_summary(spark: SparkSession, store: str) -> DataFrame:
    """One row per session: user, time range, size, pages and clicks."""
    return sessions.session_summary(_actions(spark, store))


def session_length_distribution(spark: SparkSession, store: str) -> DataFrame:
    """Number of sessions per session length."""
    return sessions.session_length_distribution(_actions(spark, store))


def largest_sessions(spark: SparkSession, store: str) -> DataFrame:
    """The 20 sessions with most actions."""
    return sessions.largest_sessions(_actions(spark, store), 20)


# --- session order, transitions and paths -----------------------------------------

def session_sequence(spark: SparkSession, store: str) -> DataFrame:
    """Step number of every action in its session's order."""
    return sequence.session_sequence(_actions(spark, store))


def page_transitions(spark: SparkSession, store: str) -> DataFrame:
    """Every action paired with the next action of its session."""
    return sequence.page_transitions(_actions(spark, store))


def session_page_sequences(spark: SparkSession, store: str) -> DataFrame:
    """Each session's pages in order as one list."""
    return sequence.session_page_sequences(_actions(spark, store))


def page_counts(spark: SparkSession, store: str) -> DataFrame:
    """Actions per page."""
    return paths.page_counts(_actions(spark, store))


def transition_counts(spark: SparkSession, store: str) -> DataFrame:
    """Counts of consecutive page pairs within sessions."""
    return paths.transition_counts(_actions(spark, store))


def transition_rates(spark: SparkSession, store: str) -> DataFrame:
    """Every page pair seen, with its share of the source page's actions."""
    return paths.transition_rates(_actions(spark, store))


def top_transitions(spark: SparkSession, store: str) -> DataFrame:
    """The 20 most frequent page transitions."""
    return paths.top_transitions(_actions(spark, store), 20)


def page_conversion_by_day(spark: SparkSession, store: str) -> DataFrame:
    """Conversion of each step of the path 1..7 per date of the source action."""
    return paths.page_conversion_by_day(_actions(spark, store), paths.DEFAULT_PATH)


def page_conversion_by_city(spark: SparkSession, store: str) -> DataFrame:
    """Conversion of each step of the path 1..7 per city of the source action."""
    return paths.page_conversion_by_city(_actions(spark, store), paths.DEFAULT_PATH)


def page_conversion_all_paths(spark: SparkSession, store: str) -> DataFrame:
    """Conversion of every defined page path."""
    return paths.page_conversion_all_paths(_actions(spark, store), read_page_paths(spark, store))


def sessions_completing_path(spark: SparkSession, store: str) -> DataFrame:
    """Sessions that walk the path 1..7 as consecutive actions."""
    return paths.sessions_completing_path(_actions(spark, store), paths.DEFAULT_PATH)


def entry_exit_pages(spark: SparkSession, store: str) -> DataFrame:
    """Per page: actions, sessions entering and leaving on it."""
    return paths.entry_exit_pages(_actions(spark, store))


def session_page_sequence_chunks(spark: SparkSession, store: str) -> DataFrame:
    """Each session's pages in order as lists of at most 1000 steps."""
    return sequence.session_page_sequence_chunks(_actions(spark, store), 1000)


def user_summary(spark: SparkSession, store: str) -> DataFrame:
    """One row per user: sessions, actions by kind and time range."""
    return sessions.user_summary(_actions(spark, store))


def search_to_click(spark: SparkSession, store: str) -> DataFrame:
    """Per search term: searches and how many are directly followed by a click."""
    return quality.search_to_click(_actions(spark, store))


def filter_path_pages(spark: SparkSession, store: str) -> DataFrame:
    """Actions on the source pages of the path 1..7."""
    return paths.filter_path_pages(_actions(spark, store), paths.DEFAULT_PATH)


def path_transitions(spark: SparkSession, store: str) -> DataFrame:
    """Transitions that are steps of the path 1..7."""
    return paths.path_transitions(sequence.page_transitions(_actions(spark, store)), paths.DEFAULT_PATH)


def transitions_with_page_counts(spark: SparkSession, store: str) -> DataFrame:
    """Transition counts next to their source page's action count."""
    return paths.transitions_with_page_counts(_actions(spark, store))


def flow_labels(spark: SparkSession, store: str) -> DataFrame:
    """Transition counts with their 'from->to' label."""
    return paths.flow_labels(paths.transition_counts(_actions(spark, store)))


def conversion_rates(spark: SparkSession, store: str) -> DataFrame:
    """Transition counts with their rate and percentage text."""
    return paths.conversion_rates(paths.transitions_with_page_counts(_actions(spark, store)))


# --- approximate statistics ----------------------------------------------------------

def approx_top_categories(spark: SparkSession, store: str) -> DataFrame:
    """Top 10 clicked categories with click counts within a stated bound."""
    return approx.approx_top_categories(_actions(spark, store), 10)


def approx_distinct_sessions_per_category(spark: SparkSession, store: str) -> DataFrame:
    """Estimated distinct sessions per category."""
    return approx.approx_distinct_sessions_per_category(_actions(spark, store))


def approx_distinct_users_per_page(spark: SparkSession, store: str) -> DataFrame:
    """Estimated distinct users per page."""
    return approx.approx_distinct_users_per_page(_actions(spark, store))


def approx_session_length_quantiles(spark: SparkSession, store: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile session length."""
    return approx.approx_session_length_quantiles(_actions(spark, store))


# --- data quality and monitoring ---------------------------------------------------------

def hourly_action_counts(spark: SparkSession, store: str) -> DataFrame:
    """Actions per hour and kind."""
    return quality.hourly_action_counts(_actions(spark, store))


def top_search_keywords(spark: SparkSession, store: str) -> DataFrame:
    """The 20 most frequent normalised search terms."""
    return quality.top_search_keywords(_actions(spark, store), 20)


def action_log_profile(spark: SparkSession, store: str) -> DataFrame:
    """Per column: rows, nulls, absence markers and present values."""
    return quality.action_log_profile(_actions(spark, store))


def out_of_order_actions(spark: SparkSession, store: str) -> DataFrame:
    """Actions that arrived after a later-timed action of their session."""
    return quality.out_of_order_actions(_actions(spark, store))


def late_log_files(spark: SparkSession, store: str) -> DataFrame:
    """Log files that landed after a later-opened file of their collector."""
    return quality.late_log_files(read_log_files(spark, store))


def log_line_validation_summary(spark: SparkSession, store: str) -> DataFrame:
    """Raw line counts per file and validation outcome."""
    return validation_summary(read_log_lines(spark, store))


# --- ingest and stored tables --------------------------------------------------------------

def ingest_action_log(spark: SparkSession, store: str) -> DataFrame:
    """Strict ingest of a checked export; fails when any line is invalid."""
    out = ingest.ingest_action_log(read_clean_lines(spark, store), new_work_dir(spark, "actions"))
    return ingest.read_typed_actions(spark, out)


def ingest_action_log_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Typed actions of the valid raw lines; invalid lines go to quarantine."""
    out = ingest.ingest_with_quarantine(read_log_lines(spark, store), new_work_dir(spark, "ingest"))
    return ingest.read_valid_actions(spark, out)


def recover_quarantined_lines(spark: SparkSession, store: str) -> DataFrame:
    """Actions of quarantined lines that could be repaired, added to the typed table."""
    out = ingest.ingest_with_quarantine(read_log_lines(spark, store), new_work_dir(spark, "ingest"))
    return recovery.read_recovered(spark, recovery.recover_quarantine(spark, out))


def parse_action_log(spark: SparkSession, store: str) -> DataFrame:
    """Every raw line with its validation outcome and, when valid, its typed fields."""
    return parse_log_lines(read_log_lines(spark, store))


def write_report(spark: SparkSession, store: str) -> DataFrame:
    """Writes the page conversion report as a table and returns it as read back."""
    out = sinks.write_report(paths.page_conversion(_actions(spark, store)), new_work_dir(spark, "report"))
    return spark.read.parquet(out)


def store_actions_by_date(spark: SparkSession, store: str) -> DataFrame:
    """The action log written partitioned by date and read back."""
    out = sinks.store_actions_by_date(_actions(spark, store), new_work_dir(spark, "actions_by_date"))
    return sinks.read_actions_by_date(spark, out)


def conversion_report_from_log(spark: SparkSession, store: str) -> DataFrame:
    """Page conversion report straight from a checked log; fails when any line is invalid."""
    out = reports.conversion_report_from_log(read_clean_lines(spark, store),
                                             new_work_dir(spark, "conversion_report"))
    return spark.read.parquet(out)


def category_report_from_log(spark: SparkSession, store: str) -> DataFrame:
    """Top categories and their top sessions from a checked log; fails on any invalid line."""
    cats, _ = reports.category_report_from_log(
        spark, read_clean_lines(spark, store),
        new_work_dir(spark, "category_report"), new_work_dir(spark, "category_sessions"))
    return spark.read.parquet(cats)


# --- users, journeys and baskets -------------------------------------------------

def active_users_by_day(spark: SparkSession, store: str) -> DataFrame:
    """Daily, weekly and monthly active users and new users of every day."""
    return users.active_users_by_day(_actions(spark, store))


def user_retention(spark: SparkSession, store: str) -> DataFrame:
    """Share of the users first seen on a day that comes back on each later day."""
    return users.user_retention(_actions(spark, store))


def user_segments(spark: SparkSession, store: str) -> DataFrame:
    """Users in five segments by their sessions, clicks, orders and pays."""
    return users.user_segments(_actions(spark, store))


def recommend_products(spark: SparkSession, store: str) -> DataFrame:
    """Ten products per user that similar users clicked and the user has not."""
    return users.recommend_products(_actions(spark, store))


def time_on_page(spark: SparkSession, store: str) -> DataFrame:
    """Mean and median seconds on each page before the next action."""
    return journeys.time_on_page(_actions(spark, store))


def session_conversion_paths(spark: SparkSession, store: str) -> DataFrame:
    """The 20 paths of three pages that most often end in an order."""
    return journeys.session_conversion_paths(_actions(spark, store))


def category_association_rules(spark: SparkSession, store: str) -> DataFrame:
    """Categories that are ordered together, as rules with support, confidence and lift."""
    return baskets.category_association_rules(_actions(spark, store))


# --- what brings orders, and when ---------------------------------------------------

def last_click_attribution(spark: SparkSession, store: str) -> DataFrame:
    """Each ordered category with the click that last led the user to it."""
    return attribution.last_click_attribution(_actions(spark, store))


def page_order_contribution(spark: SparkSession, store: str) -> DataFrame:
    """Chance of an order from each page, and the share of orders lost without it."""
    return journeys.page_order_contribution(_actions(spark, store))


def time_to_first_order(spark: SparkSession, store: str) -> DataFrame:
    """Share of users who have ordered after each number of days."""
    return users.time_to_first_order(_actions(spark, store))


def hourly_click_anomalies(spark: SparkSession, store: str) -> DataFrame:
    """Hours with far more or fewer clicks than usual for that hour of the week."""
    return anomalies.hourly_click_anomalies(_actions(spark, store))


def metrics_cube(spark: SparkSession, store: str) -> DataFrame:
    """Clicks, orders and pays by day, city and category with all subtotals."""
    return categories.metrics_cube(_actions(spark, store))
