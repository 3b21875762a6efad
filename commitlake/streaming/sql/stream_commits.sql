FROM ({{feed_commits}})
