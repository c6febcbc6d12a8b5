"""Ordered parsing rules, as plain data.

A user agent is a list of ``product/version`` tokens and parenthesised comments (RFC 9110,
section 10.1.5).  Browsers repeat each other's tokens, so each table runs from the most
specific rule to the most general and the first rule whose pattern matches wins.

Every pattern is a Java regular expression (Spark's ``rlike``/``regexp_extract``) without
backreferences, and with lookahead for fixed words only, so it runs in linear-ish time on hostile input such as 12 KB
strings or unbalanced parentheses.  Matching is case-insensitive: clients that upper- or
lower-case the header still parse, while captured text (models, bot names) keeps its case.
Callers can pass their own tables to the functions in ``uascope.functions.parse``.
"""

from __future__ import annotations

from dataclasses import dataclass

# Up to three numeric parts; extra parts are consumed by the caller's pattern.
V = r"([0-9]+(?:\.[0-9]+){0,2})"
# The same, for systems that write versions with underscores (iOS, macOS).
VU = r"([0-9]+(?:[._][0-9]+){0,2})"


@dataclass(frozen=True)
class Rule:
    """One first-match rule.

    ``family`` is a fixed name, or None to take the family from capture group
    ``family_group``.  ``version_group`` names the capture group holding the version,
    or None when the rule gives no version.  ``hints`` are lower-case fragments of which
    the lower-cased string must contain at least one for the pattern to have a chance:
    a cheap substring test that skips the regular expression on most strings.  A match
    of a ``crawler`` rule marks the string as a crawler.
    """

    pattern: str
    family: str | None
    version_group: int | None = 1
    family_group: int | None = None
    hints: tuple[str, ...] = ()
    crawler: bool = False


# A product name ending in bot, spider or crawler, followed by a version, '/', ';', ')' or the
# end.  CUBOT is a phone brand, never a crawler.
CRAWLER_TOKEN = (
    r"(?i)(?:^|[\s(;,+])(?!cubot(?:[/;)]|$))([^\s(;,+/)]*?(?:bot|spider|crawler))(?:/" + V + r"|[/;)]|$)"
)
# A "(compatible; Name/1.2; +https://...)" comment: the conventional crawler signature.
CRAWLER_COMPATIBLE = r"(?i)\(compatible; ?([^;/()]+?)/" + V + r"[0-9.]*; ?\+https?://"
# Well-known crawlers whose product names do not end in bot, spider or crawler.
CRAWLER_NAMES = (
    r"(?i)\b(facebookexternalhit|Slurp|ia_archiver|BingPreview|Mediapartners-Google|AdsBot-Google(?:-Mobile)?)"
    r"(?:/" + V + r")?"
)

BROWSER_RULES = (
    Rule(CRAWLER_TOKEN, None, 2, 1, hints=("bot", "spider", "crawler"), crawler=True),
    Rule(CRAWLER_COMPATIBLE, None, 2, 1, hints=("compatible",), crawler=True),
    Rule(
        CRAWLER_NAMES,
        None,
        2,
        1,
        hints=("facebookexternalhit", "slurp", "ia_archiver", "bingpreview", "-google"),
        crawler=True,
    ),
    Rule(r"(?i)\bFBAV/" + V, "Facebook", hints=("fbav/",)),
    Rule(r"(?i)\bInstagram " + V, "Instagram", hints=("instagram ",)),
    Rule(r"(?i)\bEdg(?:e|A|iOS)?/" + V, "Edge", hints=("edg",)),
    Rule(r"(?i)\bOPR/" + V, "Opera", hints=("opr/",)),
    Rule(r"(?i)\bOPiOS/" + V, "Opera Mini", hints=("opios/",)),
    Rule(r"(?i)\bSamsungBrowser/" + V, "Samsung Internet", hints=("samsungbrowser/",)),
    Rule(r"(?i)\bYaBrowser/" + V, "Yandex Browser", hints=("yabrowser/",)),
    Rule(r"(?i)\bUCBrowser/" + V, "UC Browser", hints=("ucbrowser/",)),
    Rule(r"(?i)\bVivaldi/" + V, "Vivaldi", hints=("vivaldi/",)),
    Rule(r"(?i)\bDuckDuckGo/" + V, "DuckDuckGo Mobile", hints=("duckduckgo/",)),
    Rule(r"(?i)\bMiuiBrowser/" + V, "MiuiBrowser", hints=("miuibrowser/",)),
    Rule(r"(?i)\bHuaweiBrowser/" + V, "Huawei Browser", hints=("huaweibrowser/",)),
    Rule(r"(?i)\bSilk/" + V, "Amazon Silk", hints=("silk/",)),
    Rule(r"(?i)\bCriOS/" + V, "Chrome Mobile iOS", hints=("crios/",)),
    Rule(r"(?i)\bFxiOS/" + V, "Firefox iOS", hints=("fxios/",)),
    Rule(r"(?i)\b(?:Mobile|Tablet);.*\bFirefox/" + V, "Firefox Mobile", hints=("firefox/",)),
    Rule(r"(?i)\bFirefox/" + V, "Firefox", hints=("firefox/",)),
    Rule(r"(?i)\bHeadlessChrome/" + V, "HeadlessChrome", hints=("headlesschrome/",)),
    Rule(r"(?i); wv\).*\bChrome/" + V, "Chrome Mobile WebView", hints=("; wv)",)),
    Rule(r"(?i)\bChrome/" + V + r"[0-9.]* Mobile\b", "Chrome Mobile", hints=("chrome/",)),
    Rule(r"(?i)\bChrome/" + V, "Chrome", hints=("chrome/",)),
    Rule(r"(?i)\bVersion/" + V + r".*\bMobile\b.*\bSafari/", "Mobile Safari", hints=("version/",)),
    Rule(
        r"(?i)\((?:iPhone|iPad|iPod)\b[^)]*\).*\bAppleWebKit/.*\bMobile/",
        "Mobile Safari UI/WKWebView",
        None,
        hints=("applewebkit/",),
    ),
    Rule(r"(?i)\bVersion/" + V + r".*\bSafari/", "Safari", hints=("version/",)),
    Rule(r"(?i)\bMSIE " + V, "IE", hints=("msie ",)),
    Rule(r"(?i)\bTrident/[0-9.]+.*\brv:" + V, "IE", hints=("trident/",)),
    # A string that is one product token, such as curl/8.1.0 or okhttp/4.9: a tool or library.
    Rule(r"(?i)^([a-z][a-z0-9_.-]*)/" + V + r"[0-9.]*$", None, version_group=2, family_group=1, hints=("/",)),
)
BROWSER_DEFAULT = "Other"

# Windows NT kernel versions and the releases they stand for.
WINDOWS_NT_RELEASES = {
    "10.0": "10",
    "6.3": "8.1",
    "6.2": "8",
    "6.1": "7",
    "6.0": "Vista",
    "5.2": "XP",
    "5.1": "XP",
    "5.0": "2000",
}

OS_RULES = (
    Rule(r"(?i)\bWindows Phone(?: OS)? " + V, "Windows Phone", hints=("windows phone",)),
    Rule(r"(?i)\bWindows NT ([0-9]+\.[0-9]+)", "Windows", hints=("windows nt ",)),
    Rule(r"(?i)\bWindows\b", "Windows", None, hints=("windows",)),
    Rule(r"(?i)\b(?:iPhone|CPU) OS " + VU, "iOS", hints=(" os ",)),
    Rule(r"(?i)\b(?:iPhone|iPad|iPod)\b", "iOS", None, hints=("iphone", "ipad", "ipod")),
    Rule(r"(?i)\bAndroid[ /]?" + V, "Android", hints=("android",)),
    Rule(r"(?i)\bAndroid\b", "Android", None, hints=("android",)),
    Rule(r"(?i)\bTizen[ /]?" + V, "Tizen", hints=("tizen",)),
    Rule(r"(?i)\b(?:Web0S|webOS)\b", "webOS", None, hints=("web0s", "webos")),
    Rule(r"(?i)\bKAIOS/" + V, "KaiOS", hints=("kaios/",)),
    Rule(r"(?i)\bPlayStation \d+ " + V, "PlayStation", hints=("playstation ",)),
    Rule(r"(?i)\bCrOS [^ )]+ " + V, "Chrome OS", hints=("cros ",)),
    Rule(r"(?i)\bCrOS\b", "Chrome OS", None, hints=("cros",)),
    Rule(r"(?i)\bMac OS X " + VU, "Mac OS X", hints=("mac os x ",)),
    Rule(r"(?i)\bMacintosh\b", "Mac OS X", None, hints=("macintosh",)),
    Rule(r"(?i)\b(?:Linux|X11)\b", "Linux", None, hints=("linux", "x11")),
)
OS_DEFAULT = "Other"
# Families whose versions are written with underscores.
UNDERSCORE_VERSION_OS = ("iOS", "Mac OS X")

# Apple devices: the token names the model.  An iPad may also say "CPU iPhone OS".
IPAD = Rule(r"(?i)\biPad\b", "iPad", None, hints=("ipad",))
APPLE_DEVICES = (
    IPAD,
    Rule(r"(?i)\biPhone\b", "iPhone", None, hints=("iphone",)),
    Rule(r"(?i)\biPod\b", "iPod", None, hints=("ipod",)),
    Rule(r"(?i)\bMacintosh\b", "Mac", None, hints=("macintosh",)),
)
APPLE_BRAND = "Apple"
APPLE_OS = ("iOS", "Mac OS X")  # other systems may claim to be "like iPhone"

# On Android the model is the comment field after the version (an optional locale field
# such as "en-us;" is skipped).  It may hold one level of brackets, as in "moto g(7)".  A
# trailing " Build/..." is not part of the model.
ANDROID_MODEL = r"(?i)\bAndroid[ /]?[0-9._]*;(?: *[a-z]{2}[-_][a-z]{2};)? *((?:[^;()]++|\([^()]*\))++)"
BUILD_SUFFIX = r"(?i) +Build/.*$"

# Model prefixes and the makers they belong to, most specific first.
MODEL_BRANDS = (
    ("SM-", "Samsung"),
    ("GT-", "Samsung"),
    ("SAMSUNG", "Samsung"),
    ("Galaxy", "Samsung"),
    ("Pixel", "Google"),
    ("Nexus", "Google"),
    ("CPH", "OPPO"),
    ("OPPO", "OPPO"),
    ("RMX", "Realme"),
    ("Redmi", "Xiaomi"),
    ("Mi ", "Xiaomi"),
    ("POCO", "Xiaomi"),
    ("moto", "Motorola"),
    ("Nokia", "Nokia"),
    ("HUAWEI", "Huawei"),
    ("HONOR", "Honor"),
    ("LM-", "LG"),
    ("ONEPLUS", "OnePlus"),
    ("vivo", "vivo"),
    ("KF", "Amazon"),
)
# Otherwise a model written "Maker Model ..." names its maker in the first word.
MODEL_MAKER_WORD = r"^(\p{Lu}\p{Ll}{2,}) \S"

# Comment field that marks a touch screen on Windows.
TOUCH_COMMENT = Rule(r"(?i)[(;] *Touch *[;)]", "touch", None, hints=("touch",))
TOUCH_OS = ("iOS", "Android", "Windows Phone")

# Category tests.
PHONE_TOKEN = Rule(r"(?i)\b(?:iPhone|iPod)\b", "phone", None, hints=("iphone", "ipod"))
TABLET_TOKEN = Rule(
    r"(?i)\b(?:iPad|Tablet|Kindle|Silk)\b", "tablet", None, hints=("ipad", "tablet", "kindle", "silk")
)
MOBILE_TOKEN = Rule(r"(?i)\bMobile\b", "mobile", None, hints=("mobile",))
DESKTOP_OS = ("Windows", "Mac OS X", "Linux", "Chrome OS")
