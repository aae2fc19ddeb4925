"""Table schemas, label domains and the weekly-page segment."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame

# Declared columns of each source table, as Spark DDL types.  Timestamps are
# wall-clock values without a time zone.  Other columns pass through.
DECLARED_COLUMNS: dict[str, dict[str, str]] = {
    "members": {
        "customer_id": "bigint",
        "gender": "string",
        "birth": "date",
        "registered_at": "timestamp_ntz",
    },
    "products": {"product_id": "bigint", "category": "string"},
    "purchases": {
        "customer_id": "bigint",
        "product_id": "bigint",
        "transaction_at": "timestamp_ntz",
        "total": "decimal(18,2)",
    },
    "member_actions": {
        "customer_id": "bigint",
        "product_id": "bigint",
        "action_type": "string",
        "action_at": "timestamp_ntz",
        "referrer": "string",
    },
    "promotions": {"promotion_id": "bigint", "published_at": "timestamp_ntz"},
}

TABLE_NAMES: tuple[str, ...] = tuple(DECLARED_COLUMNS)

# Tables that only some metrics need, beside the five.
FURTHER_COLUMNS: dict[str, dict[str, str]] = {
    "promotion_categories": {"promotion_id": "bigint", "category": "string"},
    "visit_events": {
        "visit_id": "bigint",
        "product_id": "bigint",
        "action_type": "string",
        "action_at": "timestamp_ntz",
    },
}

# Display labels of gender codes; any other code has no label.
GENDER_LABELS: dict[str, str] = {"F": "女", "M": "男"}

# Display labels of referral channel codes; any other code has no label.
CHANNEL_LABELS: dict[str, str] = {
    "direct": "直接訪問",
    "email": "電子郵件",
    "paid_ads": "廣告",
    "referral": "其他網站",
    "search_engine": "搜尋引擎",
    "social_media": "社群網站",
    "unknown": "未知",
}

# Age bands: lower edges in completed years and their labels.  Ages below the
# first edge (including negative ages of future births) take the first label;
# the last label also takes unknown ages.
AGE_BAND_EDGES: tuple[int, ...] = (20, 30, 40, 50, 60)
AGE_BAND_LABELS: tuple[str, ...] = ("0-19歲", "20-29歲", "30-39歲", "40-49歲", "50-59歲", "60歲以上")


class Tables:
    """The five source tables as DataFrames, bound by name.

    Each table may be given as a DataFrame or as a function returning one;
    a function runs the first time its table is used, so a job reads and
    checks only the tables its metrics touch.  :meth:`as_dict` binds all five.

    Metrics that can be derived from one small aggregate ask for it through
    :meth:`shared`.  A job writing several such metrics calls
    :meth:`keep_shared` first: each shared aggregate is then persisted and
    built once, so the table behind it is scanned once for all of them.
    """

    def __init__(self, members, products, purchases, member_actions, promotions):
        self._sources = {
            "members": members,
            "products": products,
            "purchases": purchases,
            "member_actions": member_actions,
            "promotions": promotions,
        }
        self._frames: dict[str, DataFrame] = {}
        self._shared: dict[str, DataFrame] = {}
        self._keep_shared = False

    def shared(self, name: str, build: Callable[["Tables"], DataFrame]) -> DataFrame:
        """The aggregate ``name``, built by ``build`` once for these tables."""
        if name not in self._shared:
            df = build(self)
            if self._keep_shared:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._shared[name] = df
        return self._shared[name]

    def keep_shared(self) -> None:
        """Persist shared aggregates, those built already and those to come,
        until :meth:`release_shared`."""
        if not self._keep_shared:
            for name, df in self._shared.items():
                self._shared[name] = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._keep_shared = True

    def build_shared(self) -> None:
        """Compute every persisted shared aggregate now.

        Metrics written concurrently would otherwise each start computing the
        same aggregate before any of them had stored it.
        """
        if self._keep_shared and self._shared:
            with ThreadPoolExecutor(max_workers=len(self._shared)) as pool:
                list(pool.map(lambda df: df.count(), self._shared.values()))

    def release_shared(self) -> None:
        """Drop the shared aggregates and stop persisting new ones."""
        if self._keep_shared:
            for df in self._shared.values():
                df.unpersist()
        self._shared.clear()
        self._keep_shared = False

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            source = self._sources[name]
            self._frames[name] = source if isinstance(source, DataFrame) else source()
        return self._frames[name]

    @property
    def members(self) -> DataFrame:
        return self.table("members")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @property
    def member_actions(self) -> DataFrame:
        return self.table("member_actions")

    @property
    def promotions(self) -> DataFrame:
        return self.table("promotions")

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self._sources}


@dataclass(frozen=True)
class Segment:
    """The weekly page's filter: selected age-band, gender and channel labels.

    ``None`` selects every known label.  An empty list, or labels outside the
    domain, select nothing.  Members without a mapped gender or a birth date,
    and events without a mapped channel, never pass, even when everything is
    selected.
    """

    age_groups: Sequence[str] | None = None
    genders: Sequence[str] | None = None
    channels: Sequence[str] | None = None

    def age_group_labels(self) -> list[str]:
        chosen = AGE_BAND_LABELS if self.age_groups is None else self.age_groups
        return [b for b in AGE_BAND_LABELS if b in set(chosen)]

    def gender_codes(self) -> list[str]:
        chosen = set(GENDER_LABELS.values() if self.genders is None else self.genders)
        return [code for code, label in GENDER_LABELS.items() if label in chosen]

    def channel_codes(self) -> list[str]:
        chosen = set(CHANNEL_LABELS.values() if self.channels is None else self.channels)
        return [code for code, label in CHANNEL_LABELS.items() if label in chosen]


EVERYONE = Segment()

# Women aged 30 and over arriving from the direct, e-mail, paid-ads or search channels.
WOMEN_30_PLUS_FOUR_CHANNELS = Segment(
    age_groups=("30-39歲", "40-49歲", "50-59歲", "60歲以上"),
    genders=("女",),
    channels=("直接訪問", "電子郵件", "廣告", "搜尋引擎"),
)
