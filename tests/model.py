"""A plain sequential model of the recognition rules, one event at a time, for checking the
Spark jobs. It shares no code with the library."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

TRACKED = {"helpful", "thank-you", "brilliant", "clutch"}
THRESHOLDS = [1, 5, 10, 20]
MILESTONES = [10, 25, 50, 100, 250, 500]
_WS = " \t\n\x0b\x0c\r\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
_MENTION = re.compile(r"<@([A-Za-z0-9_]+)\|?[^>]*>", re.S)


def js_trim(s: str) -> str:
    return s.strip(_WS)


def title(count) -> str:
    for low, name in [(500, "Hall of Fame"), (250, "Legend"), (100, "Champion"), (50, "Expert"),
                      (25, "Mentor"), (10, "Helper"), (1, "Contributor")]:
        if count is not None and count >= low:
            return name
    return "Newcomer"


def parse_kudos(text: str, sender: str):
    t = js_trim(text)
    m = _MENTION.match(t)
    if not m or m.group(1) == sender:
        return None
    return m.group(1), js_trim(t[m.end():])


def utc_day(ts: datetime) -> date:
    return ts.astimezone(timezone.utc).date()


class Model:
    """Replays deduplicated log rows in a given order and keeps every counter."""

    def __init__(self, effective_days: bool = False):
        self.effective_days, self.last_day = effective_days, {}
        self.msg_count, self.msg_owner, self.msg_sent = {}, {}, defaultdict(set)
        self.crossings = {}
        self.user = {}
        self.period = {"day": {}, "week": {}, "month": {}}
        self.streak = {}
        self.milestones = {}
        self.ms_sent = defaultdict(set)
        self.settings = {}
        self.gate = {}
        self.history = []

    def _floored(self, table, key, delta, credit_only_creates=True):
        if key not in table:
            if delta < 0:
                return None
            table[key] = 0
        table[key] = max(0, table[key] + delta)
        return table[key]

    def credit(self, user, delta, seq, ts, source, day):
        if self.effective_days:
            # A late row counts on the latest day the user has reached.
            day = self.last_day[user] = max(day, self.last_day.get(user, day))
        count = self._floored(self.user, user, delta)
        self._floored(self.period["day"], (user, day), delta)
        self._floored(self.period["week"], (user, day - timedelta(days=day.weekday())), delta)
        self._floored(self.period["month"], (user, day.year, day.month), delta)
        self.history.append((seq, user, delta, count or 0))
        if delta > 0:
            cur, lng, last = self.streak.get(user, (0, 0, None))
            cur = cur if last == day else cur + 1 if last is not None and day == last + timedelta(days=1) else 1
            self.streak[user] = (cur, max(lng, cur), day)
            for lv in MILESTONES:
                if lv not in self.ms_sent[user] and count >= lv:
                    self.ms_sent[user].add(lv)
                    self.milestones[(user, lv)] = (seq, ts, count)
                    break

    def reaction(self, kind, seq, ts, msg, channel, author):
        if kind == "add":
            self.msg_owner.setdefault(msg, (channel, author, ts))
            count = self._floored(self.msg_count, msg, 1)
            owner = self.msg_owner[msg][1]
            for lv in THRESHOLDS:
                if lv not in self.msg_sent[msg] and count >= lv:
                    self.msg_sent[msg].add(lv)
                    self.crossings[(msg, lv)] = (seq, ts, count, owner)
                    self.gate[(msg, lv)] = self.settings.get(owner, True)
            self.credit(author, 1, seq, ts, "reaction", utc_day(ts))
        else:
            self._floored(self.msg_count, msg, -1)
            if author:
                self.credit(author, -1, seq, ts, "removal", utc_day(ts))

    def setting(self, user, action):
        now = self.settings.get(user, True)
        self.settings[user] = True if action == "on" else False if action == "off" else not now


def events(reactions: list[dict], commands: list[dict]):
    """Deduplicated accepted events as (ts, seq, kind, payload)."""
    out = []
    for r in {r["seq"]: r for r in reactions}.values():
        item = r["item"] or {}
        if r["reaction"] not in TRACKED or item.get("type") != "message" or not item.get("channel") or item.get("ts") is None:
            continue
        msg = f"{item['channel']}-{item['ts']}"
        author = r["item_user"]
        if r["type"] == "reaction_added" and author and author != r["user_id"]:
            out.append((r["ts"], r["seq"], "add", (msg, item["channel"], author)))
        elif r["type"] == "reaction_removed":
            out.append((r["ts"], r["seq"], "remove", (msg, item["channel"], author or None)))
    for c in {c["seq"]: c for c in commands}.values():
        if c["command"] == "/appreciate":
            parsed = parse_kudos(c["text"], c["user_id"])
            if parsed:
                out.append((c["ts"], c["seq"], "kudos", parsed[0]))
        elif c["command"] == "/appreciate-settings":
            arg = js_trim(c["text"]).lower()
            out.append((c["ts"], c["seq"], "setting", (c["user_id"], arg if arg in ("on", "off") else "toggle")))
    return out


def replay(reactions: list[dict], commands: list[dict], by_seq: bool = False) -> Model:
    """Replay in (ts, seq) order, or in seq order with effective times for each
    user, as the streams apply them."""
    model = Model(effective_days=by_seq)
    rows = sorted(events(reactions, commands), key=(lambda e: e[1]) if by_seq else (lambda e: (e[0], e[1])))
    for ts, seq, kind, payload in rows:
        if kind in ("add", "remove"):
            msg, channel, author = payload
            model.reaction(kind, seq, ts, msg, channel, author)
        elif kind == "kudos":
            model.credit(payload, 1, seq, ts, "kudos", utc_day(ts))
        else:
            model.setting(*payload)
    return model
