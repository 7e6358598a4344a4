"""Storage analysis: chargeback, unused or at-risk volumes, and dependencies through shared volumes."""
