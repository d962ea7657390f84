"""Erasure of user data from the nightly job's folder, on request.

Each load of requests first records the incidents to delete in an erasure log, by hashed ID. The log
is the requester's audit record, and its entries act as tombstones that stop later messages from
restoring an incident. The incidents are then deleted from the store as ordinary changes, which the
reports subtract. Finally, a single purge scrubs every file in the folder that could still identify
the users. Source tables and earlier exports are outside the folder and are not modified.

The store is scanned once for all loads. Matches are kept in scratch space until the run ends.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from ticketloom.operators.dedup import keep_first
from ticketloom.operators.joins import Lookup, prefilter_by_keys
from ticketloom.plans.feed_loads import FeedLoader, in_loads, incident_digest
from ticketloom.schemas import LONG, schema
from ticketloom.sources.loads import LoadFolder
from ticketloom.sources.scratch import materialize, scratch_scope


class UserDataEraser:
    """Applies erasure requests `(request_id, requested_on, user_id)` to a loader's folder.

    The loader must include every report in the folder, or the omitted ones keep their user counts.
    """

    def __init__(self, loader: FeedLoader):
        self.loader = loader
        self._purges = LoadFolder(
            loader.spark, f"{loader.folder}/purges", schema(id=LONG)
        )

    def receipts(self) -> DataFrame:
        """Return `incidents_removed` per request, attributed to each user's first request."""
        tombstones = self.loader.erased.read()
        return tombstones.groupBy("request_id").agg(
            count("digest").alias("incidents_removed")
        )

    def erase(self, requests: DataFrame, max_loads: int = 3) -> None:
        """Delete every incident whose current user has a pending erasure request.

        Requests are batched by date into at most `max_loads` loads. To resume an interrupted run,
        pass the same requests again.
        """
        user_id = self.loader.rules.text("user_id").alias("user_id")
        requests = requests.select("request_id", "requested_on", user_id)
        with scratch_scope():
            self.loader.apply(self._loads(requests, max_loads))
            if self._is_unfinished():
                self._purge(requests)

    def _is_unfinished(self) -> bool:
        return self._purges.last_load() < self.loader.erased.last_load()

    def _loads(
        self, requests: DataFrame, max_loads: int
    ) -> Iterator[Callable[[int], None]]:
        tombstones = self.loader.erased.read()
        if self._is_unfinished():
            yield partial(self._remove, tombstones, self.loader.store.current())
        pending = materialize(
            requests.join(tombstones, "request_id", "left_anti"), "requests"
        )
        daily_counts = dict(pending.groupBy("requested_on").count().collect())
        if not daily_counts:
            return
        incidents = self._named_incidents(pending, sum(daily_counts.values()))
        for days in in_loads(sorted(daily_counts), max_loads):
            in_batch = col("requested_on").isin(*days)
            yield partial(
                self._apply, pending.filter(in_batch), incidents.filter(in_batch)
            )

    def _named_incidents(self, requests: DataFrame, n_requests: int) -> DataFrame:
        """Materialize the users' current incidents, each joined to its user's first request.

        Deleting one user's incidents does not affect other users, so this is valid for all loads.
        """
        first_requests = keep_first(
            requests, ["user_id"], ["requested_on", "request_id"]
        )
        candidates = prefilter_by_keys(
            self.loader.store.current(), requests, ["user_id"], n_requests
        )
        return materialize(
            Lookup(first_requests, ["user_id"]).joined_to(candidates), "named-incidents"
        )

    def _apply(self, requests: DataFrame, incidents: DataFrame, load_id: int) -> None:
        erasure_log = self.loader.erased
        erasure_load_id = self.loader.erased.last_load() + 1
        request_markers = requests.select("request_id", lit(None))
        erasure_log.append(
            incidents.select("request_id", incident_digest()).union(request_markers),
            erasure_load_id,
        )
        self._remove(erasure_log.since(erasure_load_id - 1), incidents, load_id)

    def _remove(
        self, tombstones: DataFrame, incidents: DataFrame, load_id: int
    ) -> None:
        with_digest = incidents.select("*", incident_digest())
        self.loader.store.remove(
            Lookup(tombstones.dropna(), ["digest"]).matched(with_digest), load_id
        )

    def _purge(self, requests: DataFrame) -> None:
        loader = self.loader
        erased_users = requests.select(
            col("user_id").alias("_user"), lit(True).alias("_named")
        )
        user_lookup = Lookup(
            materialize(erased_users.dropna().distinct(), "erased-users"), ["_user"]
        )

        def drop_erased_users(
            df: DataFrame, user_id: Column | None = None
        ) -> DataFrame:
            keyed = df.withColumn(
                "_user", col("user_id") if user_id is None else user_id
            )
            return (
                user_lookup.joined_to(keyed, "left")
                .filter("_named IS NULL")
                .select(*df.columns)
            )

        loader.compact()
        loader.store.changes.scrub(
            lambda df: drop_erased_users(loader.without_erased(df))
        )
        for report in loader.reports.values():
            if report.member == "user_id":
                report.members.scrub(drop_erased_users)
        drop_erased_users_raw = partial(
            drop_erased_users, user_id=loader.rules.text("user_id")
        )
        quarantine = loader.quarantine
        quarantine.replace(
            drop_erased_users_raw(quarantine.read()), quarantine.last_load() + 1
        )
        quarantine.scrub(drop_erased_users_raw)
        self._purges.write(loader.spark.range(0), loader.erased.last_load())
