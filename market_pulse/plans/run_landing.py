"""Command-line entry that lands both message feeds, for ``spark-submit``.

    spark-submit --packages <Kafka source for Spark> --py-files market_pulse.zip market_pulse/plans/run_landing.py \
        --servers broker:9092 --out /data/landed --checkpoint /data/checkpoints/landing

Runs until it is stopped; with ``--once`` it lands what is there and ends.
``--messages`` reads stored message files instead of a broker.  The nightly
batch reads the landed messages with ``--landed``.
"""

from __future__ import annotations

import argparse

from market_pulse import DEFAULT_ZONE
from market_pulse.plans.run_nightly import build_session_from_submit
from market_pulse.session import build_session
from market_pulse.streaming import feeds


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Land the post and tick messages by topic and arrival day.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers")
    source.add_argument("--messages", help="folder of stored message files")
    parser.add_argument("--out", required=True, help="folder of the landed messages")
    parser.add_argument("--checkpoint", required=True, help="folder that remembers what has landed")
    parser.add_argument("--once", action="store_true", help="land what is there, then end")
    parser.add_argument("--zone", default=DEFAULT_ZONE)
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session_from_submit()
    kafka = {"kafka.bootstrap.servers": args.servers} if args.servers else None
    messages = feeds.subscribe(spark, path=args.messages, kafka_options=kafka)
    feeds.run_landing(messages, args.out, args.checkpoint, args.zone, available_now=args.once).awaitTermination()


if __name__ == "__main__":
    main()
