"""Customer experience: interactions, journeys, feedback and sentiment."""
