"""Short, single-purpose saved queries for support staff and dashboards."""
