-- uses: user_habits
SELECT * EXCLUDE (days) FROM user_habits WHERE days = 28
