"""Town and county panels, dashboard data marts, and town-level birth rate models."""
