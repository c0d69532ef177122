-- uses: story_clusters
SELECT * FROM story_clusters
