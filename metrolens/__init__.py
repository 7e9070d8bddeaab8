"""metrolens: Spark jobs for metro ridership analytics and live arrival boards.

The library turns landed ridership extracts into a clean daily fact, ranked
summary tables and report views, and turns polled arrival-feed responses into
"next two trains" boards, in batch or with Structured Streaming.  Every job is a
DataFrame transformation planned by Catalyst; nothing is collected to the driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
