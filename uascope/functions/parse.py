"""User-agent parsing as native Spark expressions.

Each rule table is a first-match chain: the first projection tests the chain once per
string and keeps only the position of the winning rule (a cheap substring test guards each
regular expression), and the second projection turns positions into families, versions,
device and flags, running ``regexp_extract`` only for the winning rule.  Both are narrow
projections, so the parse stays in whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uascope.functions import rules as R
from uascope.functions.clean import fill_unknown_column
from uascope.schema import ATTRIBUTES, UNKNOWN


def _hinted(ua: Column, hints: Sequence[str], test: Column) -> Column:
    """``test`` guarded by a substring check on the lower-cased string (evaluated first)."""
    if not hints:
        return test
    lowered = F.lower(ua)
    present = None
    for h in hints:
        present = lowered.contains(h) if present is None else present | lowered.contains(h)
    return present & test


def _matches(ua: Column, rule: R.Rule) -> Column:
    return _hinted(ua, rule.hints, ua.rlike(rule.pattern))


def _extract(ua: Column, pattern: str, group: int) -> Column:
    """regexp_extract that gives NULL instead of '' when the group is empty."""
    return F.nullif(F.regexp_extract(ua, pattern, group), F.lit(""))


def rule_index(ua: Column, rules: Sequence[R.Rule]) -> Column:
    """Position of the first rule whose pattern matches, or NULL: the one place a chain's
    patterns are tested, so families and versions only run the winning rule's pattern."""
    expr = None
    for i, rule in enumerate(rules):
        cond = _matches(ua, rule)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _by_index(index: Column, rules: Sequence[R.Rule], value, default: Column) -> Column:
    expr = None
    for i, rule in enumerate(rules):
        cond = index == F.lit(i)
        expr = F.when(cond, value(rule)) if expr is None else expr.when(cond, value(rule))
    return expr.otherwise(default)


def _family(ua: Column, rule: R.Rule) -> Column:
    if rule.family_group is None:
        return F.lit(rule.family)
    return _extract(ua, rule.pattern, rule.family_group)


def _version(ua: Column, rule: R.Rule) -> Column:
    if rule.version_group is None:
        return F.lit(None).cast("string")
    return _extract(ua, rule.pattern, rule.version_group)


def family_of(ua: Column, index: Column, rules: Sequence[R.Rule], default: str) -> Column:
    return _by_index(index, rules, lambda r: _family(ua, r), F.lit(default))


def version_of(ua: Column, index: Column, rules: Sequence[R.Rule]) -> Column:
    return _by_index(index, rules, lambda r: _version(ua, r), F.lit(None).cast("string"))


def _os_version_value(ua: Column, rule: R.Rule) -> Column:
    v = _version(ua, rule)
    if rule.family in R.UNDERSCORE_VERSION_OS:
        return F.translate(v, "_", ".")
    if rule.family == "Windows" and rule.version_group is not None:
        releases = F.create_map(
            *[F.lit(x) for kv in R.WINDOWS_NT_RELEASES.items() for x in kv]
        )
        return F.coalesce(F.element_at(releases, v), v)
    return v


def os_version_of(ua: Column, index: Column, rules: Sequence[R.Rule] = R.OS_RULES) -> Column:
    return _by_index(index, rules, lambda r: _os_version_value(ua, r), F.lit(None).cast("string"))


def crawler_of(index: Column, rules: Sequence[R.Rule] = R.BROWSER_RULES) -> Column:
    """Crawler flag: the winning browser rule is a crawler rule (a product name ending in
    bot, spider or crawler, or a compatible comment with a URL)."""
    crawlers = [i for i, r in enumerate(rules) if r.crawler]
    return F.coalesce(index.isin(*crawlers), F.lit(False))


def browser_family(ua: Column, rules: Sequence[R.Rule] = R.BROWSER_RULES) -> Column:
    return family_of(ua, rule_index(ua, rules), rules, R.BROWSER_DEFAULT)


def browser_version(ua: Column, rules: Sequence[R.Rule] = R.BROWSER_RULES) -> Column:
    return version_of(ua, rule_index(ua, rules), rules)


def os_family(ua: Column, rules: Sequence[R.Rule] = R.OS_RULES) -> Column:
    return family_of(ua, rule_index(ua, rules), rules, R.OS_DEFAULT)


def os_version(ua: Column, rules: Sequence[R.Rule] = R.OS_RULES) -> Column:
    return os_version_of(ua, rule_index(ua, rules), rules)


def is_bot(ua: Column) -> Column:
    """Crawler flag computed on its own (see ``crawler_of``)."""
    crawlers = [r for r in R.BROWSER_RULES if r.crawler]
    return crawler_of(rule_index(ua, crawlers), crawlers)


def android_model(ua: Column) -> Column:
    """The comment field after the Android version, as written, without a Build suffix."""
    raw = F.regexp_extract(ua, R.ANDROID_MODEL, 1)
    return F.nullif(F.regexp_replace(raw, R.BUILD_SUFFIX, ""), F.lit(""))


def brand_of_model(model: Column, brands: Sequence[tuple[str, str]] = R.MODEL_BRANDS) -> Column:
    lowered = F.lower(model)
    expr = None
    for prefix, brand in brands:
        cond = lowered.startswith(prefix.lower())
        expr = F.when(cond, F.lit(brand)) if expr is None else expr.when(cond, F.lit(brand))
    maker = F.nullif(F.regexp_extract(model, R.MODEL_MAKER_WORD, 1), F.lit(""))
    return expr.otherwise(maker)


def apple_index(ua: Column) -> Column:
    """Position of the Apple device token in the string (iPhone, iPad, iPod, Mac), or NULL."""
    return rule_index(ua, R.APPLE_DEVICES)


def device_brand(apple: Column, os: Column, model: Column) -> Column:
    return F.when(apple.isNotNull() & os.isin(*R.APPLE_OS), F.lit(R.APPLE_BRAND)).when(
        (os == "Android") & model.isNotNull(), brand_of_model(model)
    )


def device_model(apple: Column, os: Column, model: Column) -> Column:
    models = F.array(*[F.lit(r.family) for r in R.APPLE_DEVICES])
    return F.when(apple.isNotNull() & os.isin(*R.APPLE_OS), F.element_at(models, apple + F.lit(1))).when(
        os == "Android", model
    )


def touch_capable(ua: Column, os: Column) -> Column:
    return os.isin(*R.TOUCH_OS) | (os.startswith("Windows") & _matches(ua, R.TOUCH_COMMENT))


def device_category(ua: Column, os: Column, bot: Column) -> Column:
    """Category with the lookup's precedence: Mobile, Tablet, Desktop, Bot, else Unknown."""
    android = os == "Android"
    mobile_token = _matches(ua, R.MOBILE_TOKEN)
    tablet_token = _matches(ua, R.TABLET_TOKEN)
    mobile = (
        (_matches(ua, R.PHONE_TOKEN) & ~_matches(ua, R.IPAD))
        | (os == "Windows Phone")
        | (android & mobile_token)
        | (mobile_token & ~tablet_token & ~android & (os == R.OS_DEFAULT))
    )
    tablet = tablet_token | (android & ~mobile_token)
    desktop = os.isin(*R.DESKTOP_OS)
    return (
        F.when(mobile, "Mobile")
        .when(tablet, "Tablet")
        .when(desktop, "Desktop")
        .when(bot, "Bot")
        .otherwise(UNKNOWN)
    )


# Temporary column names used between the parse stages.
_T = "__ua_"


def _expressions(ua_col: str) -> tuple[dict[str, Column], dict[str, Column]]:
    """The raw-token and derived attribute expressions for one agent column.

    Building the rule chains takes thousands of calls into the JVM, so the finished
    expressions are kept per Spark application and agent column and reused by every plan.
    """
    sc = SparkContext._active_spark_context
    key = (sc.applicationId if sc is not None else None, ua_col)
    if key not in _EXPRESSIONS:
        ua = F.col(ua_col)
        raw = {
            _T + "bri": rule_index(ua, R.BROWSER_RULES),
            _T + "osi": rule_index(ua, R.OS_RULES),
            _T + "am": android_model(ua),
            _T + "apple": apple_index(ua),
        }
        bri, osi, model = F.col(_T + "bri"), F.col(_T + "osi"), F.col(_T + "am")
        apple = F.col(_T + "apple")
        os = family_of(ua, osi, R.OS_RULES, R.OS_DEFAULT)
        bot = crawler_of(bri)
        derived = {
            "device_browser": family_of(ua, bri, R.BROWSER_RULES, R.BROWSER_DEFAULT),
            "device_browser_version": version_of(ua, bri, R.BROWSER_RULES),
            "device_os": os,
            "device_os_version": os_version_of(ua, osi),
            "device_brand": device_brand(apple, os, model),
            "device_model": device_model(apple, os, model),
            "device_is_touch_capable": touch_capable(ua, os),
            "is_bot": bot,
            "device_category": device_category(ua, os, bot),
        }
        cleaned = {c: fill_unknown_column(c, e).alias(c) for c, e in derived.items()}
        _EXPRESSIONS[key] = (raw, cleaned)
    return _EXPRESSIONS[key]


_EXPRESSIONS: dict[tuple[str | None, str], tuple[dict[str, Column], dict[str, Column]]] = {}


def parse_columns(df: DataFrame, ua_col: str = "user_agent", only: Sequence[str] | None = None) -> DataFrame:
    """Add the nine cleaned lookup attributes (or the subset ``only``) parsed from ``ua_col``.

    Attributes depend on the string alone.  Text attributes are never NULL or blank
    ('Unknown' when missing) and flags are never NULL.  Two projections: raw tokens first
    (browser, OS, crawler flag, Android model), then the attributes derived from them, so
    a shared result such as the OS family is evaluated once per row.
    """
    raw, cleaned = _expressions(ua_col)
    wanted = list(ATTRIBUTES) if only is None else list(only)
    keep = [c for c in df.columns if c not in wanted]
    staged = df.select(*keep, *[e.alias(name) for name, e in raw.items()])
    return staged.select(*keep, *[cleaned[c] for c in wanted])


def spread_for_parsing(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a set of distinct agents over the cluster's cores before parsing.

    Parsing costs CPU per string rather than per byte: an agent set of a few megabytes
    would become a single task after adaptive coalescing.  A round-robin repartition to an
    explicit count (a shuffle of the distinct agents only, never of events) keeps every
    core busy.  A caller that knows the number of agents passes ``partitions``; otherwise it
    is the session's number of shuffle partitions, which is sized for the data, and never
    fewer than there are cores.
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(max(1, n))


def parse_agents(df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
    """Apply every attribute extraction to each row of an agent table (narrow; no shuffle)."""
    return parse_columns(df, ua_col)


def extract_browser(df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
    return parse_columns(df, ua_col, ("device_browser", "device_browser_version"))


def extract_os(df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
    return parse_columns(df, ua_col, ("device_os", "device_os_version"))


def extract_device(df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
    return parse_columns(df, ua_col, ("device_brand", "device_model"))


def flag_touch(df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
    return parse_columns(df, ua_col, ("device_is_touch_capable",))


def flag_bot(df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
    return parse_columns(df, ua_col, ("is_bot",))


def classify_device(df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
    return parse_columns(df, ua_col, ("device_category",))
