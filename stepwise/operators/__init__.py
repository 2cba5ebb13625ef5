"""DataFrame -> DataFrame analyses over the event export."""
