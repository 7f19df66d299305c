"""Visitor behavior analytics: funnels, journeys, retention, goals and attribution."""
