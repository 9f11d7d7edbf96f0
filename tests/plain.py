"""The trial cohort and the daily trend in plain Python, row by row, to compare Spark's results with."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql import SparkSession

from launchlens.config import DashboardConfig
from launchlens.sources.tables import Tables


class PlainTables:
    """The tables of a folder as lists of rows; instants are in UTC."""

    def __init__(self, spark: SparkSession, folder: str, cfg: DashboardConfig) -> None:
        tables = Tables(spark, folder)
        micros = lambda name: [f"unix_micros({f.name}) as {f.name}" if f.dataType.typeName() == "timestamp" else f.name
                               for f in tables[name].schema.fields]
        self.users, self.subscriptions, self.meetings, self.prescriptions = (
            tables[name].selectExpr(*micros(name)).collect() for name in ("users", "subscriptions", "meetings", "prescriptions"))
        self.cfg, self.launch, self.now = cfg, int(cfg.launch.timestamp() * 10**6), int(cfg.as_of.timestamp() * 10**6)

    def accounts(self, flow: str | None = None) -> list:
        """Patients of a flow (of all without `flow`) outside the test domain, whenever created."""
        return [u for u in self.users if u.type == self.cfg.user_type and u.email is not None
                and not u.email.lower().endswith(self.cfg.test_domain) and flow in (None, u.landing_source)]

    def attended(self, m) -> bool:
        return m.state == "scheduled" and m.time is not None and m.time < self.now and m.user_no_show_at is None

    def trial_cohort(self, accounts: list) -> Counter:
        """Members by lifecycle bucket, unsubscribes and stuck reasons; each email counts with its newest trial."""
        email = {u.id: u.email.lower() for u in accounts}
        newest: dict = {}
        for s in self.subscriptions:
            if s.trial_end_at is not None and s.user_id in email and s.created_at >= self.launch:
                key = email[s.user_id]
                if key not in newest or (s.created_at, s.id) > (newest[key].created_at, newest[key].id):
                    newest[key] = s
        consults = defaultdict(list)
        for m in self.meetings:
            if m.user_email is not None:
                consults[m.user_email.lower()].append(m)
        out: Counter = Counter()
        for key, s in newest.items():
            mine = consults[key]
            seen = any(map(self.attended, mine))
            upcoming = any(m.state == "scheduled" and m.time is not None and m.time >= self.now for m in mine)
            bucket = "seen" if seen else "gone" if s.active is False else "scheduled" if upcoming else "stuck"
            out.update(["trials", bucket] + ["unsub"] * (s.active is False) + ["unsub_after_dr"] * (s.active is False and seen))
            if bucket == "stuck":
                out[("st_noshow" if any(m.user_no_show_at is not None for m in mine) else "st_cancel" if mine else "st_never")] += 1
        return out

    def daily_trend(self) -> dict[date, dict[str, int]]:
        day = lambda t: date(1970, 1, 1) + timedelta(days=t // (86_400 * 10**6))
        accounts = [u for u in self.accounts(self.cfg.flow) if u.created_at is not None and u.created_at >= self.launch]
        ids, emails = {u.id for u in accounts}, {u.email.lower() for u in accounts}
        counts = Counter(("ac", day(u.created_at)) for u in accounts)
        counts.update({("tr", day(s.created_at), s.user_id) for s in self.subscriptions
                       if s.trial_end_at is not None and s.created_at >= self.launch and s.user_id in ids})
        first: dict = {}
        touches = [("bk", m.user_email.lower(), m.created_at) for m in self.meetings if m.user_email]
        touches += [("md", m.user_email.lower(), m.time) for m in self.meetings if m.user_email and self.attended(m)]
        touches += [("rx", p.patient_id, p.issued_at) for p in self.prescriptions if p.issued_at is not None]
        for metric, who, at in touches:
            if at >= self.launch and who in (ids if metric == "rx" else emails):
                first[metric, who] = min(at, first.get((metric, who), at))
        counts.update((metric, day(at)) for (metric, _), at in first.items())
        per_day: dict = defaultdict(Counter)
        for (metric, when, *_), n in counts.items():
            per_day[when][metric] += n
        length = (self.cfg.as_of_day - self.cfg.launch_day).days + 1
        return {d: {m: per_day[d][m] for m in ("ac", "tr", "bk", "md", "rx")} for d in (self.cfg.launch_day + timedelta(days=k) for k in range(length))}
