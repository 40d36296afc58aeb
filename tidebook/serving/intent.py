"""Represent the parsed intent of a trade question and compile it to SQL on the wide mart."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from tidebook import schema
from tidebook.functions.sql_text import string_literal
from tidebook.serving.plain_language import UnclearQuestionError

YEAR = "trade_year"
NO_PARTNER_DATA_MESSAGE = "The statistics do not record with whom a country trades."

# SQL templates for the measures. `{only}` is a placeholder for an optional FILTER clause.
VALUE = "sum(value_usd){only}"
VOLUME = "sum(quantity_tonnes){only}"
PRICE = f"try_divide({VALUE}, {VOLUME})"

_CHANGE_TEMPLATES = {
    "difference": "({end} - {start})",
    "percent": "100 * try_divide({end} - {start}, {start})",
    "multiple": "try_divide({end}, {start})",
}
_GROUP_COLUMNS_BY_FILTER = {
    "countries": {"country_name", "continent"},
    "product": {"commodity_name"},
}
_CONTINENT_JOIN_SQL = (
    "mart_trade_combined JOIN (SELECT un_code, min(continent_group) AS continent FROM ref_country GROUP BY un_code) "
    "ON country_un_code = un_code"
)


@dataclass
class Intent:
    """The parsed components of a question. An empty list applies no filter.

    Attributes:
        years: Predicates on the year, such as ">= 2000".
        end_years: The start and end years compared by a `change`.
        thresholds: HAVING predicates on the aggregated amount.
        picked: The dimension column to list; with `count`, only the top or bottom N values are returned.
        breakdown: Columns to group by.
        counted: The column whose distinct values are counted.
        share_of: The filter, "countries" or "product", that defines the numerator of a share.
        is_fall: Whether the question asks for a decrease, which negates the change.
    """

    countries: list[str]
    continents: list[str]
    product_words: list[str] = field(default_factory=list)
    flags: Sequence[str] = schema.TRUSTED_FLAGS
    flows: Sequence[str] = ()
    years: list[str] = field(default_factory=list)
    end_years: Sequence[int] = ()
    measures: set[str] = field(default_factory=set)
    thresholds: list[str] = field(default_factory=list)
    picked: str | None = None
    count: int | None = None
    ascending: bool = False
    breakdown: set[str] = field(default_factory=set)
    counted: str | None = None
    share_of: str | None = None
    change: str | None = None
    is_fall: bool = False
    is_yearly_mean: bool = False

    def statement(self) -> str:
        """Build SQL that selects the grouping columns (year first) and `amount`. Only top-N queries have a LIMIT."""
        group_keys = sorted(
            (self.breakdown | {self.picked}) - {None}, key=lambda column: column != YEAR
        )
        self._check(group_keys)
        sort_expr = "round(amount, 2)" if self.share_of is None else "amount"
        rank_order = [sort_expr if self.ascending else f"{sort_expr} DESC", *group_keys]
        needs_continents = self.continents or "continent" in (*group_keys, self.counted)
        return (
            f"SELECT {', '.join([*group_keys, f'{self._amount()} AS amount'])} "
            f"FROM {_CONTINENT_JOIN_SQL if needs_continents else 'mart_trade_combined'} "
            f"WHERE {' AND '.join(self._conditions(group_keys)) or 'true'} GROUP BY ALL "
            f"HAVING {' AND '.join(f'amount {condition}' for condition in ['IS NOT NULL', *self.thresholds])} "
            f"ORDER BY {', '.join(group_keys if YEAR in group_keys and self.count is None else rank_order)}"
        ) + ("" if self.count is None else f" LIMIT {self.count}")

    def _check(self, group_keys: Sequence[str]) -> None:
        num_derived_metrics = sum(
            map(bool, [self.counted, self.share_of, self.change, self.is_yearly_mean])
        )
        is_single_range = len(self.years) < 2 or sorted(
            condition[0] for condition in self.years
        ) == ["<", ">"]
        is_valid_share = self._parts().get(
            self.share_of
        ) and not _GROUP_COLUMNS_BY_FILTER[self.share_of] & set(group_keys)
        asks_for_partners = len(self.countries) == 1 and _GROUP_COLUMNS_BY_FILTER[
            "countries"
        ] & {*group_keys, self.counted}
        violations = {
            NO_PARTNER_DATA_MESSAGE: asks_for_partners,
            "Ask about one flow at a time.": len(self.flows) > 1,
            "Name one span or list of years.": not is_single_range,
            "Ask for one kind of figure at a time.": len(self.measures) > 1
            or num_derived_metrics > 1,
            "Ask for a breakdown by one thing at a time, or by one and the year.": len(
                set(group_keys) - {YEAR}
            )
            > 1,
            "Rank one thing, without a further breakdown.": self.count is not None
            and group_keys != [self.picked],
            "Ask which countries, commodities or years pass the bound.": self.thresholds
            and not group_keys,
            "Count countries or commodities without an amount.": self.counted
            and self.measures,
            "Prices do not add up.": PRICE in self.measures
            and (self.share_of or self.is_yearly_mean),
            "Name the two years between which to measure the change.": self.change
            and not self.end_years,
            "A change or a yearly average spans years.": YEAR in group_keys
            and (self.change or self.is_yearly_mean),
            "Ask for the share of named countries together, or of a product.": self.share_of
            and not is_valid_share,
        }
        for message, is_violated in violations.items():
            if is_violated:
                raise UnclearQuestionError(message)

    def _amount(self) -> str:
        measure = (
            f"count(DISTINCT {self.counted})"
            if self.counted
            else next(iter(self.measures), VALUE)
        )

        def render_measure(condition: str | None = None) -> str:
            return measure.format(
                only=f" FILTER (WHERE {condition})" if condition else ""
            )

        if self.share_of:
            return f"try_divide(coalesce({render_measure(self._parts()[self.share_of])}, 0), {render_measure()})"
        if self.change:
            start, end = (render_measure(f"{YEAR} = {year}") for year in self.end_years)
            return "-" * self.is_fall + _CHANGE_TEMPLATES[self.change].format(
                start=start, end=end
            )
        return (
            f"try_divide({render_measure()}, count(DISTINCT {YEAR}))"
            if self.is_yearly_mean
            else render_measure()
        )

    def _parts(self) -> dict[str, str]:
        product_filter = " AND ".join(
            f"contains(lower(commodity_name), {string_literal(word)})"
            for word in self.product_words
        )
        return {
            "countries": _build_in_predicate("country_name", self.countries),
            "product": product_filter,
        }

    def _conditions(self, group_keys: Sequence[str]) -> list[str]:
        non_null_columns = [
            *group_keys,
            *[YEAR] * self.is_yearly_mean,
            *["quantity_tonnes"] * bool(self.measures - {VALUE}),
        ]
        conditions = [
            _build_in_predicate("data_quality_flag", self.flags),
            _build_in_predicate("trade_flow_code", self.flows),
            _build_in_predicate("continent", self.continents),
            *(f"{YEAR} {condition}" for condition in self.years),
            *(
                condition
                for filter_name, condition in self._parts().items()
                if filter_name != self.share_of
            ),
            *(f"{column} IS NOT NULL" for column in non_null_columns),
        ]
        return list(filter(None, conditions))


def _build_in_predicate(column: str, values: Sequence[str]) -> str:
    return f"{column} IN ({', '.join(map(string_literal, values))})" if values else ""
