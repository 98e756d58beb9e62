"""Hand-labelled English word forms and their lemmas, grouped by part of speech."""

LABELLED_FORMS = {
    "noun": """
        actors:actor stories:story boxes:box classes:class churches:church dishes:dish heroes:hero
        pianos:piano photos:photo potatoes:potato days:day keys:key toys:toy ferries:ferry ties:tie
        bakeries:bakery zombies:zombie cookies:cookie circuses:circus buses:bus viruses:virus
        lenses:lens canvases:canvas biases:bias houses:house causes:cause cases:case prizes:prize
        headaches:headache niches:niche beaches:beach shoes:shoe canoes:canoe quizzes:quiz
        weddings:wedding endings:ending glaciers:glacier elections:election railways:railway
        shipwrecks:shipwreck lighthouses:lighthouse orchards:orchard minutes:minute fans:fan
        mice:mouse teeth:tooth knives:knife children:child men:man women:woman feet:foot
        crises:crisis wolves:wolf thieves:thief lives:life leaves:leaf shelves:shelf geese:goose
        analyses:analysis criteria:criterion firemen:fireman lens:lens canvas:canvas bias:bias
        species:species series:series news:news chaos:chaos focus:focus analysis:analysis
        glass:glass teacher:teacher forest:forest thing:thing morning:morning ending:ending
        bed:bed speed:speed interest:interest
    """,
    "verb": """
        hated:hate stared:stare starred:star hoped:hope hopped:hop hoping:hope hopping:hop
        hating:hate staring:stare starring:star taped:tape tapped:tap planned:plan planed:plane
        loved:love moved:move smiled:smile baked:bake wanted:want handed:hand ended:end
        needed:need played:play enjoyed:enjoy tried:try cried:cry carried:carry hurried:hurry
        tries:try satisfies:satisfy dies:die died:die dying:die tying:tie trying:try playing:play
        agreed:agree agreeing:agree seeing:see stopped:stop dragged:drag running:run sitting:sit
        admitted:admit preferred:prefer visited:visit opened:open offered:offer travelled:travel
        traveled:travel panicked:panic fixed:fix mixing:mix showed:show snowing:snow rained:rain
        looked:look watches:watch pushes:push misses:miss buzzes:buzz goes:go echoes:echo
        dazzles:dazzle collapses:collapse astonishes:astonish soars:soar wavers:waver
        delivers:deliver enthralls:enthrall infuriates:infuriate singing:sing bringing:bring
        writing:write making:make using:use arguing:argue quitting:quit bought:buy ate:eat
        slept:sleep took:take fought:fight seen:see drawn:draw felt:feel stolen:steal found:find
        meant:mean built:build eaten:eat ran:run wore:wear fallen:fall shown:show said:say
        written:write heard:hear brought:bring went:go saw:see left:leave leaves:leave lives:live
        swam:swim made:make thought:think
    """,
    "adjective": """
        darker:dark darkest:dark bigger:big biggest:big sadder:sad thinnest:thin hotter:hot
        funnier:funny funniest:funny happier:happy earlier:early ugliest:ugly nicer:nice
        finest:fine larger:large simplest:simple wiser:wise truer:true freer:free newer:new
        slowest:slow greyer:grey longer:long strongest:strong cleverer:clever quieter:quiet
        cheaper:cheap dullest:dull better:good best:good worse:bad worst:bad wretched:wretched
        wicked:wicked naked:naked dazzling:dazzling bitter:bitter tender:tender honest:honest
        modest:modest famous:famous endless:endless
    """,
}
