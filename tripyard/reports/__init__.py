"""Reports implemented as DataFrame transformations.

``trips`` and ``zones`` follow the schemas of the trips and zones tables. Trips are aggregated by
zone id before the join with zones, so partial aggregation reduces skew from hot zones and large
geometry strings are never shuffled with trip rows.
"""
