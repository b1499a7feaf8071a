"""Replace PII with surrogates, which keep text natural and make undetected PII hard to spot.

Uses only built-in Spark functions. A surrogate is derived from a secret key, the entity and an
attempt number, so an entity gets the same surrogate in every document. The first attempt is used
unless it collides with another entity's surrogate or a real value in the corpus. Only the few
entities that need a retry are joined back to their documents; all others are replaced map-side.
"""

from dataclasses import dataclass, field
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.corpus import nest_extra_columns, let, restore_columns
from spendlake.llm.entities import PiiDetector
from spendlake.llm.surrogates import (
    build_given_name_mapping,
    match_mention_format,
    generate_surrogate,
)
from spendlake.operators.joins import join_lookup
from spendlake.sources.scratch import materialize_to_parquet

# Environment variable that jobs read the secret key from.
KEY_ENV_VAR = "SPENDLAKE_SURROGATE_KEY"

_ATTEMPTS_PER_PASS = 8


@dataclass(frozen=True)
class Pseudonymizer:
    """Replaces names, emails, IP addresses, phone, card, bank and national ID numbers, and secrets.

    Surrogates preserve the gender and script of given names, the script and gendered suffix of
    family names, and the format of numbers. Distinct entities of the same kind get distinct
    surrogates. No surrogate matches a real value in the corpus, except for given names, which are
    permuted among themselves.

    The key is visible in query plans, and detected entities are written under
    `spark.checkpoint.dir`. Treat event logs and that directory as being as sensitive as the corpus.
    """

    key: bytes = field(repr=False)
    detector: PiiDetector = field(default_factory=PiiDetector)

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError(
                "Without a key, anyone could test guesses against the surrogates"
            )

    def replace(self, documents: DataFrame) -> DataFrame:
        """Pseudonymize `text` and add `surrogates`, listing each replacement's kind and text.

        An existing `surrogates` column is overwritten. Each row is processed separately, even if
        its id is null or duplicated. Text that is null or has no mentions is left unchanged and
        gets an empty list. Long texts are not truncated. Surrogate collisions are resolved in favor
        of the earlier attempt, then the smaller entity value. Empty input produces empty output.
        """
        text = F.col("text")
        keyed_df = nest_extra_columns(documents).withColumn(
            "row", F.xxhash64("doc_id", text)
        )
        mention = F.explode(F.regexp_extract_all(text, self.detector.pattern(text), 0))
        mentions = (
            keyed_df.select("row", mention.alias("mention"))
            .select("row", self.detector.entity(F.col("mention")).alias("entity"))
            .distinct()
        )
        mentions = materialize_to_parquet(mentions, "mentions")
        retried_entities = self._assign(mentions.select("entity").distinct()).filter(
            "attempt > 0"
        )
        retries_by_row = (
            join_lookup(
                mentions,
                retried_entities.select("entity", "attempt"),
                ["entity"],
                "inner",
            )
            .groupBy("row")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias(
                    "retries"
                )
            )
        )
        pseudonymized_df = (
            keyed_df.join(
                materialize_to_parquet(retries_by_row, "retries"), "row", "left"
            )
            .withColumn("pattern", self.detector.pattern(text))
            .select("doc_id", "rest", F.inline(F.array(self._rewritten(text))))
        )
        return restore_columns(
            pseudonymized_df, documents, {"surrogates": F.col("surrogates")}
        )

    def _assign(self, entities: DataFrame) -> DataFrame:
        """Return each `entity` with its first collision-free `attempt` and `candidate`."""
        entity = F.col("entity")
        pending = materialize_to_parquet(
            entities.filter(entity.kind != "given_name"), "entities"
        )
        reserved, assigned = pending.toDF("candidate"), []
        candidate = entity.withField(
            "value", generate_surrogate(self.key, entity, F.col("attempt"))
        )
        for max_attempt in count(0, _ATTEMPTS_PER_PASS):
            attempts = F.sequence(
                F.lit(max(max_attempt - _ATTEMPTS_PER_PASS + 1, 0)), F.lit(max_attempt)
            )
            entity_attempts = pending.withColumn("attempt", F.explode(attempts))
            resolved = (
                entity_attempts.withColumn("candidate", candidate)
                .groupBy("candidate")
                .agg(F.min(F.struct("attempt", "entity")).alias("claim"))
                .join(reserved, "candidate", "left_anti")
                .groupBy("claim.entity")
                .agg(F.min(F.struct("claim.attempt", "candidate")).alias("kept"))
            )
            assigned.append(
                materialize_to_parquet(
                    resolved.select("entity", "kept.*"), "surrogates"
                )
            )
            pending = materialize_to_parquet(
                pending.join(assigned[-1], "entity", "left_anti"), "entities"
            )
            if pending.isEmpty():
                return reduce(DataFrame.union, assigned)
            reserved = reserved.union(assigned[-1].select("candidate"))

    def _rewritten(self, text: Column) -> Column:
        """Build a struct of the new `text` and `surrogates` from the row's pattern and retries."""
        name_map = build_given_name_mapping(self.key, self.detector.given_names)
        name_map = F.map_from_arrays(
            F.lit(list(name_map)), F.lit(list(name_map.values()))
        )

        def build_replacement(mention: Column, entity: Column) -> Column:
            attempt = F.zeroifnull(F.try_element_at("retries", entity))
            surrogate = F.when(
                entity.kind == "given_name", name_map[entity.value]
            ).otherwise(
                let(
                    attempt,
                    lambda attempt: generate_surrogate(self.key, entity, attempt),
                )
            )
            formatted = let(
                surrogate, lambda value: match_mention_format(mention, entity, value)
            )
            return F.struct(entity.kind.alias("kind"), formatted.alias("text"))

        def apply_replacements(surrogates: Column) -> Column:
            fragments = F.split(text, F.col("pattern"))
            parts = F.zip_with(
                fragments, surrogates.text, lambda x, y: F.concat_ws("", x, y)
            )
            new_text = F.when(
                F.array_size(surrogates) > 0, F.array_join(parts, "")
            ).otherwise(text)
            return F.struct(
                new_text.alias("text"),
                F.coalesce(surrogates, F.array()).alias("surrogates"),
            )

        replacements = F.transform(
            F.regexp_extract_all(text, "pattern", 0),
            lambda mention: let(
                self.detector.entity(mention), lambda e: build_replacement(mention, e)
            ),
        )
        return let(replacements, apply_replacements)
