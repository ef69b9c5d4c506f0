"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Terminology:

* A *feed* is identified by ``(system_id, feed_id)``. A *snapshot* is its content at one poll.
* A *run* is one journey of a live train, identified by ``(trip_id, start_date)``, both non-null.
* A *call* is a scheduled stop of a timetable trip: a distinct ``(trip_id, stop_sequence)``.
* A stop's *station* is its ``parent_station``, or the stop itself if it has none or is unknown.
"""
