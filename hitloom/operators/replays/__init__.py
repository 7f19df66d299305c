"""Session recordings: listings, timelines, reassembly of split events and playability."""
