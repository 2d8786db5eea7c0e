"""Attendance reports over the stored daily table.

Person keys are folded (upper case, trailing spaces ignored) wherever staff
numbers are compared, because the site database compares them that way;
the stored spelling is what the reports show.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import datetime_text, days_label, fold, is_casual, seconds_of_day


def in_date_range(logs: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= date_only <= end``; a reversed range is empty."""
    return logs.where(F.col("date_only").between(F.lit(start).cast("date"),
                                                 F.lit(end).cast("date")))


def on_day(logs: DataFrame, as_of) -> DataFrame:
    """Rows of one day."""
    return logs.where(F.col("date_only") == F.lit(as_of).cast("date"))


def with_visit_state(logs: DataFrame) -> DataFrame:
    """Add ``visit_state``: ``open`` without a checkout, else ``completed``."""
    return logs.withColumn("visit_state", F.when(F.col("checkout_time").isNull(), "open")
                           .otherwise("completed"))


def with_staff_category(employees: DataFrame) -> DataFrame:
    """Add ``category``: ``casual`` for staff numbers starting with CA, else ``permanent``."""
    return employees.withColumn("category", F.when(is_casual("pf"), "casual")
                                .otherwise("permanent"))


def days_present(logs: DataFrame, start, end) -> DataFrame:
    """Rows per person in a date range, with the report's day label.

    Rows are first counted per stored spelling (a hash aggregation over the
    whole range); choosing the smallest spelling per folded person then runs
    over those few counts only.
    """
    per_spelling = (in_date_range(logs, start, end)
                    .groupBy(fold("pf").alias("_fpf"), "pf")
                    .agg(F.count(F.lit(1)).alias("_n")))
    return (per_spelling.groupBy("_fpf")
            .agg(F.min("pf").alias("pf"), F.sum("_n").cast("long").alias("days_present"))
            .select("pf", "days_present", days_label("days_present").alias("days_label")))


def dashboard_stats(employees: DataFrame, logs: DataFrame, as_of) -> DataFrame:
    """The four dashboard figures in exactly one row (zeros on empty input)."""
    staff = employees.agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.count_if(~is_casual("pf")).alias("permanent"),
        F.count_if(is_casual("pf")).alias("casuals"))
    today = (on_day(logs, as_of)
             .agg(F.count(F.lit(1)).alias("today_attendance")))
    return staff.crossJoin(today).select("total_employees", "today_attendance",
                                         "permanent", "casuals")


def link_departments(logs: DataFrame, employees: DataFrame, departments: DataFrame,
                     keep: list[str]) -> DataFrame:
    """Inner-join log rows to their employee and the employee's department on folded keys."""
    emp = employees.select(fold("pf").alias("_fpf"), fold("department_code").alias("_fdc"),
                           F.col("pf").alias("e_pf"), F.col("name").alias("e_name"),
                           F.col("department_code").alias("e_department_code"))
    dep = departments.select(fold("code").alias("_fdc"), F.col("code").alias("d_code"),
                             F.col("name").alias("d_name"))
    return (logs.withColumn("_fpf", fold("pf")).join(emp, "_fpf").join(dep, "_fdc")
            .select(*keep))


def export_links(logs: DataFrame, employees: DataFrame, departments: DataFrame,
                 start, end) -> DataFrame:
    """Visits of a date range with the staff and department fields that the export shows."""
    return link_departments(in_date_range(logs, start, end), employees, departments,
                            ["arrival_time", "checkout_time", "e_pf", "e_name",
                             "e_department_code", "d_name"])


def export_rows(linked: DataFrame) -> DataFrame:
    """Export rows of linked visits, upper-cased, latest arrival first."""
    return (linked.orderBy(F.desc("arrival_time"))
            .select(F.upper("e_name").alias("name"), F.upper("e_pf").alias("pf"),
                    F.upper("e_department_code").alias("department_code"),
                    F.upper("d_name").alias("department"),
                    datetime_text("arrival_time").alias("arrival"),
                    datetime_text("checkout_time").alias("checkout")))


EXPORT_HEADER = ["Name", "Pf", "Department Code", "Department", "Arrival", "Checkout"]


def daily_presence(logs: DataFrame) -> DataFrame:
    """Per day: distinct people present, people with an open visit, and log rows.

    Two-level aggregation (person-day, then day) keeps every stage partially
    aggregated, so no day or person is gathered in one task.
    """
    per_person = (logs.groupBy("date_only", fold("pf").alias("_fpf"))
                  .agg(F.count(F.lit(1)).alias("_rows"),
                       F.max(F.col("checkout_time").isNull().cast("int")).alias("_open")))
    return (per_person.groupBy("date_only")
            .agg(F.count(F.lit(1)).alias("present"),
                 F.sum("_open").cast("long").alias("still_open"),
                 F.sum("_rows").cast("long").alias("log_rows")))


def approx_daily_present(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct people per day (mergeable sketches)."""
    return (logs.groupBy("date_only")
            .agg(F.approx_count_distinct(fold("pf"), rsd).cast("double").alias("approx_present")))


def department_daily(logs: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct linked employees per department code and day."""
    linked = link_departments(logs, employees, departments, ["d_code", "date_only", "e_pf"])
    return (linked.distinct()
            .groupBy(F.col("d_code").alias("code"), "date_only")
            .agg(F.count(F.lit(1)).alias("present")))


def arrival_quantiles(logs: DataFrame, employees: DataFrame, departments: DataFrame,
                      accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile arrival time of day per department."""
    linked = link_departments(logs, employees, departments, ["d_code", "arrival_time"])
    x = seconds_of_day("arrival_time")
    q = F.percentile_approx(x, [0.5, 0.9], accuracy)
    return (linked.groupBy(F.col("d_code").alias("code"))
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("n_rows"))
            .select("code", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"),
                    "n_rows"))


def absent_staff(employees: DataFrame, logs: DataFrame, day) -> DataFrame:
    """Employees with no log row on ``day``."""
    present = on_day(logs, day).select(fold("pf").alias("_fpf"))
    return (employees.withColumn("_fpf", fold("pf"))
            .join(present, "_fpf", "left_anti")
            .select("pf", "name", "department_code"))


def visit_durations(logs: DataFrame) -> DataFrame:
    """Length in whole seconds of every completed visit; negative lengths are kept."""
    done = logs.where(F.col("checkout_time").isNotNull() & F.col("arrival_time").isNotNull())
    seconds = F.floor((F.unix_micros("checkout_time") - F.unix_micros("arrival_time"))
                      / F.lit(1_000_000)).cast("long")
    return done.select("id", "pf", "date_only", seconds.alias("duration_s")).distinct()


def open_visits(logs: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct stored rows without a checkout, optionally within a date range."""
    rows = logs if start is None and end is None else in_date_range(
        logs, start or dt.date.min, end or dt.date.max)
    return (with_visit_state(rows).where(F.col("visit_state") == "open")
            .select("id", "pf", "arrival_time", "date_only").distinct())


def employee_summary(employees: DataFrame, logs: DataFrame) -> DataFrame:
    """Days present, days left open, first and last day per employee (all employees)."""
    per_day = (logs.groupBy(fold("pf").alias("_fpf"), "date_only")
               .agg(F.max(F.col("checkout_time").isNull().cast("int")).alias("_open")))
    per_person = (per_day.groupBy("_fpf")
                  .agg(F.count(F.lit(1)).alias("_days"), F.sum("_open").alias("_open_days"),
                       F.min("date_only").alias("first_day"),
                       F.max("date_only").alias("last_day")))
    return (employees.withColumn("_fpf", fold("pf")).join(per_person, "_fpf", "left")
            .select("pf", "name",
                    F.coalesce(F.col("_days"), F.lit(0)).cast("long").alias("days_present"),
                    F.coalesce(F.col("_open_days"), F.lit(0)).cast("long").alias("open_days"),
                    "first_day", "last_day"))


def department_headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Permanent and casual staff per department, plus one bucket for the rest."""
    counts = (employees.groupBy(fold("department_code").alias("_fdc"))
              .agg(F.count_if(~is_casual("pf")).alias("_perm"),
                   F.count_if(is_casual("pf")).alias("_cas")))
    dep = departments.select("code", "name", fold("code").alias("_fdc"))
    matched = dep.join(counts, "_fdc", "left").select(
        "code", "name",
        F.coalesce(F.col("_perm"), F.lit(0)).alias("permanent"),
        F.coalesce(F.col("_cas"), F.lit(0)).alias("casual"))
    rest = (counts.join(dep.select("_fdc"), "_fdc", "left_anti")
            .agg(F.coalesce(F.sum("_perm"), F.lit(0)).alias("permanent"),
                 F.coalesce(F.sum("_cas"), F.lit(0)).alias("casual"))
            .select(F.lit(None).cast("string").alias("code"),
                    F.lit(None).cast("string").alias("name"), "permanent", "casual"))
    both = matched.unionByName(rest)
    return both.select("code", "name", F.col("permanent").cast("long").alias("permanent"),
                       F.col("casual").cast("long").alias("casual"),
                       (F.col("permanent") + F.col("casual")).cast("long").alias("total"))


def on_site(logs: DataFrame, employees: DataFrame, departments: DataFrame, day) -> DataFrame:
    """People with an open visit on ``day``, with name and department where known."""
    open_rows = (logs.where((F.col("date_only") == F.lit(day).cast("date"))
                            & F.col("checkout_time").isNull())
                 .groupBy(fold("pf").alias("_fpf"))
                 .agg(F.min("arrival_time").alias("arrival_time"),
                      F.min("pf").alias("_log_pf")))
    emp = (employees.groupBy(fold("pf").alias("_fpf"))
           .agg(F.min(F.struct("pf", "name", "department_code")).alias("_e")))
    dep = (departments.groupBy(fold("code").alias("_fdc"))
           .agg(F.min("name").alias("department")))
    return (open_rows.join(emp, "_fpf", "left")
            .withColumn("_fdc", fold(F.col("_e.department_code")))
            .join(dep, "_fdc", "left")
            .select(F.coalesce(F.col("_e.pf"), F.col("_log_pf")).alias("pf"),
                    F.col("_e.name").alias("name"), "department", "arrival_time"))


def attendance_streaks(logs: DataFrame) -> DataFrame:
    """Longest run of consecutive calendar days with a row, per folded staff number.

    Gaps and islands: after reducing to distinct person-days, a day minus its
    rank within the person is constant along a run of consecutive days. The
    window only orders one person's distinct days, at most one row per day.
    The longest run wins; among equally long runs the earliest.
    """
    days = (logs.groupBy(fold("pf").alias("_fpf"), "date_only")
            .agg(F.min("pf").alias("_pf")))
    rank = F.row_number().over(Window.partitionBy("_fpf").orderBy("date_only"))
    islands = (days.withColumn("_island", F.date_sub("date_only", rank))
               .groupBy("_fpf", "_island")
               .agg(F.count(F.lit(1)).alias("_len"), F.min("date_only").alias("_start"),
                    F.max("date_only").alias("_end"), F.min("_pf").alias("_pf")))
    best = F.min(F.struct((-F.col("_len")).alias("_neg_len"), F.col("_start"), F.col("_end")))
    return (islands.groupBy("_fpf")
            .agg(best.alias("_b"), F.min("_pf").alias("pf"), F.sum("_len").alias("days_present"),
                 F.count(F.lit(1)).alias("n_streaks"))
            .select("pf", (-F.col("_b._neg_len")).cast("long").alias("longest_streak"),
                    F.col("_b._start").alias("streak_start"), F.col("_b._end").alias("streak_end"),
                    F.col("days_present").cast("long").alias("days_present"), "n_streaks"))


def open_visit_rate(logs: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department and week (Monday start): rows, rows left open, and their share."""
    linked = link_departments(logs, employees, departments,
                              ["d_code", "date_only", "checkout_time"])
    return (linked.groupBy(F.col("d_code").alias("code"),
                           F.to_date(F.date_trunc("week", "date_only")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_if(F.col("checkout_time").isNull()).alias("open_visits"))
            .withColumn("open_rate", F.col("open_visits") / F.col("visits")))


def late_arrivals(logs: DataFrame, start, end, cutoff_s: int = 9 * 3600) -> DataFrame:
    """Per staff number in a date range: arrivals, arrivals after a time of day, their share.

    ``cutoff_s`` is seconds after midnight on the site clock (09:00 by
    default); an arrival exactly at the cut-off is on time. Counted per
    stored spelling first (hash aggregation), then per folded person.
    """
    late = seconds_of_day("arrival_time") > F.lit(float(cutoff_s))
    per_spelling = (in_date_range(logs, start, end)
                    .groupBy(fold("pf").alias("_fpf"), "pf")
                    .agg(F.count(F.lit(1)).alias("_n"), F.count_if(late).alias("_late")))
    return (per_spelling.groupBy("_fpf")
            .agg(F.min("pf").alias("pf"), F.sum("_n").cast("long").alias("arrivals"),
                 F.sum("_late").cast("long").alias("late_arrivals"))
            .select("pf", "arrivals", "late_arrivals",
                    (F.col("late_arrivals") / F.col("arrivals")).alias("late_share")))


def weekly_timesheet(logs: DataFrame, employees: DataFrame) -> DataFrame:
    """Days and seconds on site per employee and week, from one row per person and day.

    A visit counts in the week of its day. Days without a checkout, or with one
    before the arrival, are unfinished and add no time.
    """
    lasted = F.unix_micros("checkout_time") - F.unix_micros("arrival_time")
    staff = employees.select(fold("pf").alias("_fpf"), "pf", "name")
    return (logs.select(fold("pf").alias("_fpf"), F.to_date(F.date_trunc("week", "date_only")).alias("week_start"),
                        F.when(lasted >= 0, F.floor(lasted / 1_000_000)).alias("_seconds"))
            .groupBy("_fpf", "week_start")
            .agg(F.count("*").alias("n_days"), F.count_if(F.col("_seconds").isNull()).alias("n_unfinished"),
                 F.coalesce(F.sum("_seconds"), F.lit(0)).alias("seconds_on_site"))
            .join(staff, "_fpf")
            .select("pf", "name", "week_start", "n_days", "n_unfinished", "seconds_on_site"))


def attendance_register(logs: DataFrame, employees: DataFrame) -> DataFrame:
    """Dates present, left open and absent per employee and month, from one row per person and day.

    The site is open on each day with a row of an employee. Nobody is absent
    before the day they were registered. Dates are grouped by month first, so
    only the site's own calendar, one row, meets every employee.
    """
    staff = employees.select(fold("pf").alias("_fpf"), "pf", "name", "department_code", "created_at")
    month = F.trunc("date_only", "month").alias("month")
    known = logs.withColumn("_fpf", fold("pf")).join(staff.select("_fpf"), "_fpf", "left_semi")
    visits = known.groupBy("_fpf", month).agg(
        F.sort_array(F.collect_set("date_only")).alias("present_dates"),
        F.sort_array(F.collect_set(F.when(F.col("checkout_time").isNull(), F.col("date_only")))).alias("open_dates"))
    days = known.select("date_only").distinct().groupBy(month).agg(F.collect_list("date_only").alias("_days"))
    calendar = days.agg(F.collect_list(F.struct("month", "_days")).alias("_months"))
    none = F.array().cast("array<date>")
    present = F.coalesce("present_dates", none)
    expected = F.filter("_days", lambda day: day >= F.to_date("created_at"))
    return (staff.crossJoin(F.broadcast(calendar)).select("*", F.inline("_months"))
            .join(visits, ["_fpf", "month"], "left")
            .select("pf", "name", "department_code", "month", present.alias("present_dates"),
                    F.coalesce("open_dates", none).alias("open_dates"),
                    F.sort_array(F.array_except(expected, present)).alias("absent_dates"))
            .where((F.size("present_dates") > 0) | (F.size("absent_dates") > 0)))


def peak_occupancy(logs: DataFrame) -> DataFrame:
    """Largest number of people on site at one instant of each day, and the first such instant.

    Someone without a checkout stays until the day's end. Overlapping rows of
    one person count once. Arrivals and departures are summed per instant
    before they are put in order, so a day sorts its instants, not its people.
    """
    visits = logs.select(
        fold("pf").alias("_fpf"), F.col("arrival_time").alias("_from"),
        F.coalesce("checkout_time", F.date_add("date_only", 1).cast("timestamp")).alias("_to")) \
        .where("_to > _from").groupBy("_fpf", "_from").agg(F.max("_to").alias("_to"))
    earlier = Window.partitionBy("_fpf").orderBy("_from")
    reached = F.max("_to").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    # What an earlier visit already covers is cut off.
    alone = visits.withColumn("_from", F.greatest("_from", reached)).where("_to > _from")
    last_day = F.to_date(F.col("_to") - F.expr("INTERVAL 1 MICROSECOND"))
    days = alone.withColumn("day", F.explode(F.sequence(F.to_date("_from"), last_day)))
    midnight, next_midnight = F.col("day").cast("timestamp"), F.date_add("day", 1).cast("timestamp")
    changes = days.select("day", F.explode(F.array(
        F.struct(F.greatest("_from", midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.least("_to", next_midnight).alias("at"), F.lit(-1).alias("change")))).alias("_c")) \
        .groupBy("day", "_c.at").agg(F.sum("_c.change").alias("change"))
    present = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    return (changes.withColumn("peak", present).groupBy("day")
            .agg(F.max("peak").alias("peak"), F.min_by("at", F.struct(-F.col("peak"), "at")).alias("peak_start")))
