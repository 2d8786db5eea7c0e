"""Administrator jobs: account roster, logins and sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import accounts as AC
from rollcall.operators import sessions as SE
from rollcall.plans.common import load
from rollcall.session import new_work_dir
from rollcall.sources.tables import write_table


def list_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Usernames and creation times, newest first; hashes are never selected."""
    (masters,) = load(spark, root, "masters")
    return masters.select("username", "created_at").orderBy(F.desc_nulls_last("created_at"))


LIST_ACCOUNTS_SQL = "SELECT username, created_at FROM masters ORDER BY created_at DESC NULLS LAST"


def run_account_changes(spark: SparkSession, root: str,
                        out_dir: str | None = None) -> dict[str, str]:
    """Replay roster changes; write the change outcomes and the next masters table.

    Plain passwords are dropped in the first projection after the rule check,
    so neither output can contain them.
    """
    masters, changes = load(spark, root, "masters", "account_changes")
    replayed = AC.replay_changes(masters, changes)
    target = out_dir or new_work_dir(spark, "accounts")
    paths = {"outcomes": f"{target}/change_outcomes", "masters": f"{target}/masters"}
    write_table(replayed.select("change_id", "ts", "actor", "action", "username", "outcome"),
                paths["outcomes"])
    write_table(AC.roster_after(masters, replayed), paths["masters"])
    return paths


def apply_account_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each roster change did, in replay order."""
    paths = run_account_changes(spark, root)
    return spark.read.parquet(paths["outcomes"]).select("change_id", "outcome")


def account_roster_after_changes(spark: SparkSession, root: str) -> DataFrame:
    """The account table after replaying every change."""
    paths = run_account_changes(spark, root)
    return spark.read.parquet(paths["masters"]).select("id", "username", "password", "created_at")


def credential_policy_check(spark: SparkSession, root: str) -> DataFrame:
    """First failed password rule per add or password change."""
    (changes,) = load(spark, root, "account_changes")
    return AC.credential_policy(changes)


CREDENTIAL_POLICY_CHECK_SQL = """
SELECT change_id, action, username,
       CASE WHEN length(coalesce(password, '')) < 8 THEN 'too_short'
            WHEN NOT regexp_matches(coalesce(password, ''), '[A-Z]') THEN 'no_upper'
            WHEN action = 'add' AND NOT regexp_matches(coalesce(password, ''), '[0-9]') THEN 'no_digit'
       END AS failed_rule
FROM account_changes WHERE action IN ('add', 'change_password')
"""


def fill_defaults(spark: SparkSession, root: str,
                  now: dt.datetime = dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Stored accounts with a missing creation time set to the load time."""
    from rollcall.operators.upkeep import fill_defaults as fill
    (masters,) = load(spark, root, "masters")
    return fill(masters, now)


FILL_DEFAULTS_SQL = """
SELECT id, username, password, coalesce(created_at, TIMESTAMPTZ '2026-03-30 00:00:00+00') AS created_at
FROM masters
"""


def login_account_match(spark: SparkSession, root: str) -> DataFrame:
    """Each login attempt with the account it names, if any."""
    activity, masters = load(spark, root, "admin_activity", "masters")
    return AC.match_logins(activity, masters)


LOGIN_ACCOUNT_MATCH_SQL = """
WITH a AS (SELECT DISTINCT event_id, ts, username FROM admin_activity
           WHERE action IN ('login', 'login_failed'))
SELECT a.event_id, a.ts, a.username, m.username AS matched_username, m.username IS NOT NULL AS known
FROM a LEFT JOIN masters m ON upper(rtrim(m.username)) = upper(rtrim(a.username))
"""


def failed_logins_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Failed logins per typed account name."""
    activity, masters = load(spark, root, "admin_activity", "masters")
    return AC.failed_logins(activity, masters)


def account_last_login(spark: SparkSession, root: str) -> DataFrame:
    """Latest successful login and login count per account."""
    masters, activity = load(spark, root, "masters", "admin_activity")
    return AC.last_logins(masters, activity)


ACCOUNT_LAST_LOGIN_SQL = """
WITH l AS (SELECT DISTINCT event_id, ts, username FROM admin_activity WHERE action = 'login')
SELECT m.username, max(l.ts) AS last_login, count(l.event_id) AS n_logins
FROM masters m LEFT JOIN l ON upper(rtrim(l.username)) = upper(rtrim(m.username))
GROUP BY m.username
"""


def session_outcomes(spark: SparkSession, root: str, timeout_s: int = 900) -> DataFrame:
    """Status of every administrator event under the session rules."""
    (activity,) = load(spark, root, "admin_activity")
    return SE.session_outcomes(activity, timeout_s)


def session_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Administrator event outcomes per day and status."""
    return SE.session_status_daily(session_outcomes(spark, root))


def admin_sessions(spark: SparkSession, root: str, gap_s: int = 900) -> DataFrame:
    """Activity sessions per browser, split by idle gaps longer than ``gap_s``."""
    (activity,) = load(spark, root, "admin_activity")
    return SE.activity_sessions(activity, gap_s)


def admin_route_usage(spark: SparkSession, root: str) -> DataFrame:
    """Page requests per day and path with distinct browsers."""
    (activity,) = load(spark, root, "admin_activity")
    return SE.route_usage(activity)


ADMIN_ROUTE_USAGE_SQL = """
WITH r AS (SELECT DISTINCT event_id, client_id, ts, path FROM admin_activity WHERE action = 'request')
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, path, count(*) AS n_requests,
       count(DISTINCT client_id) AS n_clients
FROM r GROUP BY 1, 2
"""


def session_lengths_by_account(spark: SparkSession, root: str, timeout_s: int = 900) -> DataFrame:
    """Sessions and active time per login name, to see how accounts are used."""
    activity, masters = load(spark, root, "admin_activity", "masters")
    return AC.session_lengths(masters, SE.login_sessions(activity, timeout_s))


def account_change_audit(spark: SparkSession, root: str, timeout_s: int = 900) -> DataFrame:
    """The browser session in which each account change was made; none exposes a change without a sign-in."""
    changes, activity = load(spark, root, "account_changes", "admin_activity")
    return AC.audit_changes(changes, SE.signed_in_spans(activity, timeout_s), timeout_s)
