"""Default rules for marketing channels, referrer groups and local networks.

User agent rules and blocklists are deployment-specific and are not included. Patterns are plain
substrings, so a short one can match inside a longer name, as ``t.co`` does in ``target.com``.
"""

from pyspark.sql import DataFrame, SparkSession

from hitloom.sources.schemas import RULES

# Marketing channels in order of precedence, as (label, column to match, patterns).
CHANNELS = (
    (
        "paidAds",
        "url_query",
        """ad_id= aid= dclid= epik= fbclid= gclid= li_fat_id= msclkid= ob_click_id= pc_id= rdt_cid=
        scid= ttclid= twclid= utm_medium=cpc utm_medium=paid utm_source=google""",
    ),
    ("referral", "utm_medium", "referral app link"),
    ("affiliate", "utm_medium", "affiliate"),
    ("sms", "utm_medium", "sms"),
    ("sms", "utm_source", "sms"),
    (
        "llm",
        "referrer_domain",
        "chatgpt.com claude.ai copilot.microsoft.com gemini.google.com meta.ai perplexity.ai",
    ),
    (
        "Search",
        "referrer_domain",
        "baidu.com bing.com duckduckgo.com ecosia.org google. msn.com search.brave.com yandex.",
    ),
    ("Search", "utm_medium", "organic"),
    (
        "Social",
        "referrer_domain",
        """bsky.app facebook.com fb.com ig.com instagram.com linkedin. news.ycombinator.com
        pinterest. reddit. snapchat. t.co threads.net tiktok. twitter.com x.com""",
    ),
    (
        "email",
        "referrer_domain",
        "gmail. hotmail. mail.yahoo. outlook. proton.me protonmail.",
    ),
    ("email", "utm_medium", "mail"),
    (
        "Shopping",
        "referrer_domain",
        """alibaba.com aliexpress.com amazon. bestbuy.com ebay.com etsy.com newegg.com target.com
        walmart.com""",
    ),
    ("Shopping", "utm_medium", "shop"),
    ("Video", "referrer_domain", "twitch. youtube."),
    ("Video", "utm_medium", "video"),
)

# Referrer groups, mapping each canonical domain to its patterns.
REFERRER_FAMILIES = {
    "baidu.com": "baidu.",
    "bing.com": "bing.",
    "brave.com": "brave.",
    "chatgpt.com": "chatgpt.",
    "duckduckgo.com": "duckduckgo.",
    "facebook.com": "facebook.",
    "github.com": "github.",
    "google.com": "google.",
    "news.ycombinator.com": "news.ycombinator.com",
    "instagram.com": "instagram. ig.com",
    "linkedin.com": "linkedin.",
    "pinterest.com": "pinterest.",
    "reddit.com": "reddit.",
    "snapchat.com": "snapchat.",
    "twitter.com": "twitter. t.co x.com",
    "yahoo.com": "yahoo.",
    "yandex.ru": "yandex.",
}

# Loopback, private and link-local networks, which cannot be geolocated.
LOCAL_NETWORKS = """127.0.0.0/8 10.0.0.0/8 172.16.0.0/12 192.168.0.0/16 169.254.0.0/16
    ::1/128 fc00::/7 fe80::/10"""


def build_standard_rules(spark: SparkSession) -> DataFrame:
    """Build the default rule table, leaving gaps between ids for additional rules."""
    rule_groups = [
        *[("channel", *channel) for channel in CHANNELS],
        *[
            ("referrer_group", domain, "referrer_domain", p)
            for domain, p in REFERRER_FAMILIES.items()
        ],
        ("local", None, "address", LOCAL_NETWORKS),
    ]
    rules = [
        (kind, field, pattern, label)
        for kind, label, field, patterns in rule_groups
        for pattern in patterns.split()
    ]
    rule_rows = [(10 * index, *rule, False) for index, rule in enumerate(rules, 1)]
    return spark.createDataFrame(rule_rows, RULES.schema)
