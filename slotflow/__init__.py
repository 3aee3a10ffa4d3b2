"""slotflow: slot-machine wager analytics and log processing on Apache Spark.

The package turns raw game-server wager logs into symbol counts, PAR sheets and
return-to-player (RTP) reports, and processes the surrounding application,
server and syslog logs, like lists, listing titles, priced cars and crawled
pages.  Every operator is a DataFrame transformation, source or sink; nothing
is collected to the driver except small parameter tables.
"""

__all__ = ["session"]
